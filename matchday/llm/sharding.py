"""Shards of even size that keep linked documents together, by balanced label propagation.

Linked documents start in shards picked by a hash and then move, round by round, to the shard that
holds most of their group. A shard takes no more than its free capacity: where more want in than fit,
a share of them moves, picked by a hash. Documents without links cut nothing wherever they go; they
come last, larger ones first, and even out the sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.positions import with_running_sum
from matchday.session import materialize


def _loads(placed: DataFrame, shards: int) -> list[int]:
    found = {row["shard"]: row["bytes"] for row in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [int(found.get(i, 0)) for i in range(shards)]


def _by_shard(values: list[float]) -> Column:
    return F.element_at(F.array(*(F.lit(float(x)) for x in values)), F.col("target") + 1)


def _propagate(linked: DataFrame, capacity: float, shards: int, rounds: int) -> DataFrame:
    """Let the members of each group gather, while no shard takes more than ``capacity`` bytes."""
    placed = materialize(linked.withColumn("shard", F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards)).cast("int")), "shard-labels")
    for turn in range(rounds):
        free = [max(0.0, capacity - x) for x in _loads(placed, shards)]
        members = placed.groupBy("group", "shard").agg(F.count("*").alias("members"))
        is_open = F.col("shard").isin([i for i, x in enumerate(free) if x > capacity / 100])
        largest = members.where(is_open).groupBy("group").agg(
            F.max(F.struct("members", F.xxhash64("group", "shard").alias("tie"), "shard")).alias("best"))
        moves = members.join(largest, "group").where("best.shard != shard and best.members >= members").select(
            "group", "shard", F.col("best.shard").alias("target"))
        wishes = placed.join(moves, ["group", "shard"], "left")
        wanted = {row["target"]: row["bytes"] for row in wishes.where("target is not null").groupBy("target").agg(F.sum("size").alias("bytes")).collect()}
        if not wanted:
            break
        chance = [min(1.0, free[i] / wanted[i]) if i in wanted else 0.0 for i in range(shards)]
        draw = F.pmod(F.xxhash64("doc_id", "group", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        moved = F.when(F.col("target").isNotNull() & (draw < _by_shard(chance)), F.col("target")).otherwise(F.col("shard"))
        placed = materialize(wishes.withColumn("shard", moved).drop("target"), "shard-labels")
    return placed


def _even_out(rows: DataFrame, loads: list[int], order: list[str]) -> DataFrame:
    """Place rows so that the lowest loads rise to one level."""
    rest = rows.agg(F.sum("size")).first()[0] or 0
    level, under = 0.0, sorted(loads)
    for n in range(1, len(loads) + 1):
        level = (rest + sum(under[:n])) / n
        if n == len(loads) or level <= under[n]:
            break
    until, ends = 0.0, []
    for i, load in enumerate(loads):
        until += max(0.0, level - load)
        if level > load:
            ends.append((i, until))
    place = F.lit(ends[-1][0] if ends else 0)
    for i, end in reversed(ends[:-1]):
        place = F.when(F.col("_before") + F.col("size") / 2 < end, i).otherwise(place)
    return with_running_sum(rows, "_before", "size", [], order).withColumn("shard", place.cast("int")).drop("_before")


def balanced_shards(docs: DataFrame, shards: int = 8, rounds: int = 12) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (0 to ``shards - 1``) and ``slot``.

    ``size`` is the text's UTF-8 length plus 1; a NULL text counts as empty. Documents with equal texts
    are linked. Slots number the rows of a shard from 0 without gaps. A group larger than a shard is
    spread over as few shards as its size asks for, repeated rows are placed each, and an empty table
    gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "group", "text_crc32"]
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                   F.xxhash64(text, F.crc32(text.cast("binary"))).alias("group")), "shard-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy("group").count().where("count > 1").select("group")
    placed = _propagate(rows.join(groups, "group", "left_semi").select(rows.columns), total / shards, shards, rounds)
    single = materialize(rows.join(groups, "group", "left_anti").select(rows.columns), "shard-rows")
    average = total / max(1, count)
    for part in (single.where(F.col("size") >= average), single.where(F.col("size") < average)):
        placed = materialize(placed.select(*rows.columns, "shard").union(
            _even_out(part, _loads(placed, shards), order).select(*rows.columns, "shard")), "shard-labels")
    numbered = with_running_sum(placed.withColumn("_one", F.lit(1)), "slot", "_one", ["shard"], order)
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))
