"""Data-quality checks as DataFrame jobs.

Each check returns a small DataFrame (offending values or a failure count);
an empty result or a zero count is a pass. Counts are computed with
aggregations that combine on the map side, so a value repeated in a third of
all rows is collapsed before any shuffle, and nothing but the summary reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack same-shaped results by column name without deduplicating."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per column: column_name, failures (rows where it is NULL), from a single scan."""
    cols = list(columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])).alias("r")
    ).select("r.*")


def repeated_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Non-NULL values occurring more than once: column_name, value (as text), n.

    Several columns are checked in one shuffle by tagging each value with its column name.
    """
    cols = list(columns)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ]))
    tagged = df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
    return tagged.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def rejected_values(df: DataFrame, accepted: dict[str, Sequence[str]]) -> DataFrame:
    """Values outside each column's accepted list (case-sensitive, NULL passes): column_name, value, n.

    Only failing cells are emitted before the shuffle, so passing data costs one scan.
    """
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
            (F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias("bad"),
        )
        for c, vals in accepted.items()
    ])
    bad = df.select(F.explode(F.filter(cells, lambda x: x["bad"])).alias("p")).select("p.column_name", "p.value")
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def orphan_counts(children: Sequence[tuple[str, DataFrame, str]], parent: DataFrame, parent_column: str) -> DataFrame:
    """Per child, the rows whose non-NULL key matches no value of the parent: label, failures.

    Children's keys are tagged with their label and reduced to (label, key,
    rows) together, then anti-joined with the parent keys once, so checks
    sharing a parent share one shuffle. Every label gets a row, 0 when clean.
    """
    tagged = union_all([
        df.where(F.col(col).isNotNull()).select(F.lit(label).alias("label"), F.col(col).alias("__k"))
        for label, df, col in children
    ])
    keys = tagged.groupBy("label", "__k").agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(F.col(parent_column).alias("__k")).where(F.col("__k").isNotNull())
    missing = keys.join(parents, "__k", "left_anti").select("label", F.col("__n").cast("bigint").alias("failures"))
    zeros = parent.sparkSession.createDataFrame([(label, 0) for label, _, _ in children], "label string, failures bigint")
    return zeros.unionByName(missing).groupBy("label").agg(F.sum("failures").cast("bigint").alias("failures"))


def negative_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where any of the columns is below zero; NULL does not fail."""
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])
    return df.where(cond)
