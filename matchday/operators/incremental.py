"""Incremental processing on plain Parquet: high-water mark, batch selection, upsert, additive schema."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.literals import ntz_literal
from matchday.session import materialize

# Some 200 MB of keys in memory at most.
BROADCAST_KEYS = 2_000_000
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Change:
    """What a merge does to a table: rows with a key in ``replaced`` leave it, then ``rows`` join it.

    ``replaced`` holds one row per key and only the key's columns; NULL equals NULL. ``rows`` has all columns of the table.
    """
    rows: DataFrame
    replaced: DataFrame

    def applied_to(self, table: DataFrame) -> DataFrame:
        """The whole table after the change."""
        return without_keys(table, self.replaced).unionByName(self.rows, allowMissingColumns=True)


def without_keys(table: DataFrame, keys: DataFrame, *conditions: Column) -> DataFrame:
    """Rows of ``table`` that share no key with ``keys``, whose columns ``conditions`` may use as well."""
    named = keys.select(*(F.col(c).alias(f"__{c}") if c in table.columns else F.col(c) for c in keys.columns))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys.columns if c in table.columns]
    return table.join(named, [*same, *conditions], "left_anti")


def high_water_mark(target: DataFrame, ts_col: str) -> dt.datetime | None:
    """Newest timestamp in the target (one aggregated value), or None when it is empty."""
    return target.agg(F.max(ts_col).alias("m")).first()["m"]


def rows_after(source: DataFrame, ts_col: str, mark: dt.datetime | None) -> DataFrame:
    """Rows loaded strictly after ``mark`` (all rows when None).

    The mark is a literal, so the filter reaches the Parquet scan and skips
    row groups whose statistics lie at or before it.
    """
    if mark is None:
        return source
    return source.where(F.col(ts_col) > ntz_literal(mark))


def latest_per_key(batch: DataFrame, key: str | list[str], ts_col: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the one with the latest ``ts_col``.

    Of several rows sharing it, the largest values of the columns ``ties`` win,
    then a hash of all values, so that every evaluation of the plan picks the
    same row. Uses a ``max_by`` aggregation rather
    than a window, so a key repeated in a large share of rows is reduced on the
    map side instead of in one task.
    """
    cols = batch.columns
    order = F.struct(ts_col, *ties, F.xxhash64(*sorted(cols)))
    packed = batch.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row"))
    return packed.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def held_rows(target: DataFrame, batch: DataFrame, key: str, ts_col: str | None = None, columns: tuple[str, ...] = (),
              rows: int | None = None) -> DataFrame:
    """The target rows whose key is in ``batch``: key, ``columns``, and with ``ts_col`` the times of both sides.

    Only these columns are compared and shuffled. A batch usually replaces few rows, so the result is small;
    store it, as several plans read it. ``batch`` must hold one row per key. With ``rows``, its number of rows, a
    batch of up to :data:`BROADCAST_KEYS` is broadcast, so that the target is searched where it lies.
    """
    times = [F.col(ts_col).alias("__held")] if ts_col else []
    arriving = batch.select(key, *([F.col(ts_col).alias("__new")] if ts_col else []))
    if rows is not None and rows <= BROADCAST_KEYS:
        arriving = F.broadcast(arriving)
    return target.select(key, *columns, *times).join(arriving, key, "inner" if ts_col else "left_semi")


def upsert(target: DataFrame, batch: DataFrame, key: str, ts_col: str | None = None, held: DataFrame | None = None,
           rows: int | None = None) -> DataFrame:
    """The whole of ``target`` after the merge that :func:`merged_change` describes."""
    return merged_change(target, batch, key, ts_col, held, rows).applied_to(target)


def merged_change(target: DataFrame, batch: DataFrame, key: str, ts_col: str | None = None, held: DataFrame | None = None,
                  rows: int | None = None) -> Change:
    """What merging ``batch`` into ``target`` on ``key`` changes; no key is deleted.

    Target rows whose key is absent from the batch stay unchanged (repeats
    kept); the batch rows are added. Columns new in the batch are added, NULL
    on old rows; columns only in the target are never dropped, and matched
    keys keep their target values for them. With ``ts_col``, target rows
    newer than the batch row for their key stay, which makes replaying an old
    batch harmless. ``batch`` must hold one row per key.

    The rows to replace are found first, from keys and times alone, or given as ``held``, the stored
    result of :func:`held_rows`. Up to :data:`BROADCAST_KEYS` of them are broadcast, so that the target is filtered
    where it lies. With ``rows``, the number of rows in the batch, a small batch adds few files to what is written.
    """
    extra = [c for c in target.columns if c not in batch.columns]
    if held is None:
        held = materialize(held_rows(target, batch, key, ts_col), "held-rows")
    few = held.count() <= BROADCAST_KEYS
    replaced = held.select(key).distinct()
    if ts_col is not None:
        wins = F.max("__held").isNull() | F.coalesce(F.max("__new") >= F.max("__held"), F.lit(False))
        compared = held.groupBy(key).agg(wins.alias("wins"))
        late, replaced = compared.where("NOT wins").select(key), compared.where("wins").select(key)
        batch = batch.join(F.broadcast(late) if few else late, key, "left_anti")
    if few:
        replaced = F.broadcast(replaced)
    incoming = batch if rows is None else batch.coalesce(-(-rows // ROWS_PER_TASK) or 1)
    if extra:
        matched_old = target.join(replaced, key, "left_semi")
        if ts_col and ts_col in target.columns:
            carried = latest_per_key(matched_old.select(key, ts_col, *extra), key, ts_col).select(key, *extra)
        else:
            carried = matched_old.groupBy(key).agg(*[F.first(c).alias(c) for c in extra])
        incoming = incoming.join(carried, key, "left")
    columns = target.columns + [c for c in batch.columns if c not in target.columns]
    return Change(incoming.select(*columns), replaced)
