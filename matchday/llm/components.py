"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node around it: the larger neighbours, or the smaller ones and the node."""
    around = _both_ways(links).toDF("node", "other")
    if not larger_only:
        around = around.where("other < node")
    smallest = around.groupBy("node").agg(F.min("other").alias("smallest"))
    hung = around.join(smallest, "node")
    if larger_only:
        moved = hung.where("other > node").select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
    else:
        moved = hung.select(F.col("other").alias("high"), F.col("smallest").alias("low")).union(
            smallest.select("node", "smallest"))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link to another.

    ``links`` has two columns of one ordered type. In turns, the larger and the smaller neighbours
    of each node are hung on the smallest node around it, which ends in one star per component after
    a number of rounds that grows with the logarithm of its size. A round joins and aggregates; no
    component is ever gathered in one task. Links with a NULL end, and of a node to itself, are ignored.
    """
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"),
                         (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("whole")).where("whole and high > low").drop("whole")
    links = materialize(links.distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("bigint"))).first()
        if found == state or not found[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        state = found
        links = materialize(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
