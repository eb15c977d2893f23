"""Running sums over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(df: DataFrame, name: str, amount: str, within: list[str], order: list[str]) -> DataFrame:
    """Adds column ``name``: the sum of ``amount`` over all rows before this one in its group.

    The order is arbitrary but total if ``order`` tells the rows apart: first by hash bucket, then by
    ``order``. Rows are summed per bucket, buckets among each other, so that a task holds only one
    bucket of a group. ``df`` is read twice and should be materialized; ``within`` columns are not NULL.
    """
    buckets = 16 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy(*within, "_bucket").agg(F.sum(amount).alias("_total"))
    bases = totals.select(*within, "_bucket", F.coalesce(F.sum("_total").over(
        Window.partitionBy(*within).orderBy("_bucket").rowsBetween(*earlier)), F.lit(0)).alias("_base"))
    inside = F.sum(amount).over(Window.partitionBy(*within, "_bucket").orderBy(*order).rowsBetween(*earlier))
    return (rows.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(bases, [*within, "_bucket"])
            .withColumn(name, F.col("_base") + F.col("_inside")).select(*df.columns, name))
