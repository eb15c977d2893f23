"""Per-key ordered computations (sequence numbers, running sums, previous row) that split hot keys.

A plain window partitioned by player puts every row of one player in one
task. Here rows are windowed per (key, bucket), where the bucket is a coarse
function of the leading order column (for example the year of a date), and
each bucket's totals are carried forward by a second window over one row per
(key, bucket). That second window sees at most one row per bucket, a bound
that does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: Sequence[Column],
    sums: dict[str, Column],
    seq_name: str = "seq",
) -> DataFrame:
    """Add a 1-based sequence number and running sums of ``sums`` within each ``key``.

    ``order`` must sort buckets in bucket order (the bucket is a monotone
    function of the first order column). Running sums skip NULLs and are 0
    before the first non-NULL value.
    """
    b = df.withColumn("__bucket", bucket)
    w_local = Window.partitionBy(key, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("__local_seq", F.row_number().over(Window.partitionBy(key, "__bucket").orderBy(*order)))
    for name, c in sums.items():
        local = local.withColumn(f"__local_{name}", F.coalesce(F.sum(c).over(w_local), F.lit(0)))
    per_bucket = b.groupBy(key, "__bucket").agg(
        F.count(F.lit(1)).alias("__n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"__s_{name}") for name, c in sums.items()]
    )
    w_prev = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, "__bucket",
        F.coalesce(F.sum("__n").over(w_prev), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__s_{name}").over(w_prev), F.lit(0)).alias(f"__off_{name}") for name in sums],
    )
    j = local.join(offsets, [key, "__bucket"], "left")
    out = j.withColumn(seq_name, (F.col("__local_seq") + F.col("__off_n")).cast("int"))
    for name in sums:
        out = out.withColumn(name, F.col(f"__local_{name}") + F.col(f"__off_{name}"))
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def previous_row(
    df: DataFrame,
    key: str,
    bucket: Column,
    order_col: str,
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` for ``order_col`` and each ``carry`` column: the values of the key's previous row.

    Rows must be unique per (key, order_col); the bucket must be a monotone
    function of ``order_col``.
    """
    fields = [order_col, *carry]
    b = df.withColumn("__bucket", bucket)
    w_local = Window.partitionBy(key, "__bucket").orderBy(order_col)
    local = b.withColumn("__prev", F.lag(F.struct(*[F.col(c) for c in fields])).over(w_local))
    last = b.groupBy(key, "__bucket").agg(F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(order_col)).alias("__last"))
    w_prev = Window.partitionBy(key).orderBy("__bucket")
    carried = last.select(key, "__bucket", F.lag("__last").over(w_prev).alias("__carried"))
    j = local.join(carried, [key, "__bucket"], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carried"))
    out = j
    for c in fields:
        out = out.withColumn(prefix + c, prev[c])
    return out.drop("__bucket", "__prev", "__carried")
