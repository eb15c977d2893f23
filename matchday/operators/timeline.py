"""Rows along a calendar: the last row before a day, sums up to it, and spells of an unchanged value.

All functions take at most one row per key and day. However often a key occurs in the source tables, its
rows here are as many as the days covered, so that a window over one key stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(daily: DataFrame, key: str, day: str, sums: list[str]) -> DataFrame:
    """Replace each column of ``sums`` by its sum over the key's days up to this one; the first one is not NULL."""
    until = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumns({c: F.sum(c).over(until) for c in sums})


def as_of(asked: DataFrame, daily: DataFrame, key: str, day: str, name: str) -> DataFrame:
    """Add to each row of ``asked`` the key's last row of ``daily`` on or before its ``day``, as a struct called ``name``.

    It is NULL where there is none. Both tables are merged into one sequence per key, instead of pairing
    each row asked for with all rows of its key.
    """
    known = daily.select(key, day, F.struct(*[c for c in daily.columns if c != key]).alias(name), F.lit(None).alias("_asked"))
    wanted = asked.select(key, day, F.lit(None).alias(name), F.struct(*asked.columns).alias("_asked"))
    # On the same day, what is known comes first.
    until = Window.partitionBy(key).orderBy(day, F.col("_asked").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.unionByName(wanted).withColumn(name, F.last(name, ignorenulls=True).over(until))
    return merged.where(F.col("_asked").isNotNull()).select("_asked.*", name)


def spells(daily: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Merge successive days with the same ``value`` into spells.

    Returns ``key``, ``value``, ``spell_number`` (from 1), ``valid_from`` (the spell's first day), ``valid_to`` (the day
    before the next spell, NULL for the last one) and ``is_current``. A return to an earlier value is a new spell.
    """
    order = Window.partitionBy(key).orderBy(day)
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(order)) | (F.row_number().over(order) == 1)
    starts = daily.select(key, day, value, changed.alias("_changed")).where("_changed")
    following = F.lead(day).over(order)
    return starts.select(key, value, F.row_number().over(order).alias("spell_number"), F.col(day).alias("valid_from"),
                         F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))
