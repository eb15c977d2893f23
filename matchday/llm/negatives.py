"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are inner products. Every vector is stored with the mean and deviation of its segments, at several
lengths. For two vectors the product of two means, plus or minus the product of two deviations, bounds what
a segment adds to their score. Starting with few long segments, rows whose bounds cannot reach an anchor's
best scores are dropped, the others are bounded again by shorter segments, and only what is left is scored
exactly. Anchors and vectors meet in blocks, so that no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.batches import map_batches
from matchday.llm.vectors import finite_vectors, in_cells, lists, matrix
from matchday.session import materialize

SEGMENT_LENGTHS = (16, 4, 2)
# One row in this many is scored at once, so that bounds have something to beat.
SCORED_AT_ONCE = 8
ANY_SCORE = (-(1 << 62), 1 << 62)


def segment_summaries(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments of each row, long segments first.

    Both are scaled so that products of two rows' values are what whole segments add to an inner product.
    """
    means, deviations = [], []
    for length in SEGMENT_LENGTHS:
        starts = np.arange(0, points.shape[1], length)
        size = np.diff(np.append(starts, points.shape[1]))
        sums = np.add.reduceat(points, starts, axis=1)
        means.append(sums / np.sqrt(size))
        deviations.append(np.sqrt((size * np.add.reduceat(points**2, starts, axis=1) - sums**2) / size))
    return np.hstack(means), np.hstack(deviations)


@dataclass
class Block:
    """Vectors of whole numbers, their ids and labels, and per segment length their means and deviations."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    points: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        points, means, deviations = (matrix(table.column(c)) for c in ("x", "means", "deviations"))
        ends = np.cumsum([-(-points.shape[1] // n) for n in SEGMENT_LENGTHS])[:-1]
        levels = list(zip(np.split(means, ends, axis=1), np.split(deviations, ends, axis=1)))
        return cls(*(table.column(c).to_numpy() for c in ("row", "vec_id", "label")), points, levels)

    def best(self, rows: np.ndarray, anchor: Block, i: int, ranges: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Of ``rows``, the ``count`` with the highest scores for anchor ``i`` within each range, and these scores."""
        first = self.points[rows[::SCORED_AT_ONCE]] @ anchor.points[i]
        floor = min(self._beaten(first, *r, count) for r in ranges)
        ceiling = max(high for _, high in ranges)
        for (means, deviations), (own_mean, own_deviation) in zip(self.levels, anchor.levels):
            middle = means[rows] @ own_mean[i]
            # Scores are whole numbers, so half a point covers rounding errors of the bounds.
            reach = deviations[rows] @ own_deviation[i] + 0.5
            rows = rows[(middle + reach >= floor) & (middle - reach <= ceiling)]
        scores = self.points[rows] @ anchor.points[i]
        found = []
        for low, high in ranges:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            order = inside[np.lexsort((self.vec_id[rows[inside]], -scores[inside]))[:count]]
            found.append((rows[order], scores[order]))
        return found

    @staticmethod
    def _beaten(scores: np.ndarray, low: int, high: int, count: int) -> int:
        """The lowest score within the range that can still be among the best ``count``, as far as ``scores`` tell."""
        inside = scores[(scores >= low) & (scores <= high)]
        return int(np.partition(inside, -count)[-count]) if len(inside) >= count else low


def _in_blocks(anchors: DataFrame, vectors: DataFrame, block_rows: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``search`` to every block of anchors together with every block of vectors."""
    blocks = [-(-df.count() // block_rows) or 1 for df in (anchors, vectors)]
    keys = ["anchor_block", "vector_block"]

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        return (rows.withColumn(keys[own], F.pmod(F.xxhash64("row"), F.lit(blocks[own])).cast("int"))
                .withColumn(keys[1 - own], F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))).groupBy(*keys))

    return dealt(anchors, 0).cogroup(dealt(vectors, 1)).applyInArrow(search, schema)


def _first(found: DataFrame, keys: list[str], found_id: str, score: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), found_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                        cells: int = 256, block_rows: int = 5_000) -> DataFrame:
    """The hard negatives of each anchor and each of its positives.

    ``vectors`` has whole numbers as ``vec_id`` and ``label``, and ``embedding``; ``is_anchor`` picks the anchors
    among its rows by these columns. Entries are cut to ``cells`` cells a unit, and the score of two rows is
    the inner product of these whole numbers. An anchor's positives are its ``positives`` best other rows of
    the same label. Its hard negatives for a positive are the ``negatives`` best rows of other labels whose
    scores lie between the two ``percent`` of the positive's. Higher scores come first, ties by smaller
    ``vec_id``; where there are fewer rows, all are returned, and none for a positive of negative score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without ``vec_id`` or ``label`` and those that ``finite_vectors`` leaves out take
    no part; repeated rows do each. An empty table gives no rows.
    """
    usable = finite_vectors(vectors.where("vec_id is not null and label is not null"), "vec_id", "label")
    usable = usable.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), in_cells(cells).alias("x"))

    def summarize(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, *map(lists, segment_summaries(matrix(batch.column("x"))))],
                                          [*batch.schema.names, "means", "deviations"])

    schema = ", ".join([*(f"{c} {t}" for c, t in usable.dtypes), "means array<double>", "deviations array<double>"])
    stored = materialize(map_batches(usable, summarize, schema, rows=4096), "segment-summaries")
    rows, anchors = stored.drop("is_anchor"), stored.where("is_anchor").drop("is_anchor")

    def find_positives(asked: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and block.num_rows:
            own, others = Block.of(asked), Block.of(block)
            for i in range(len(own.row)):
                same = np.flatnonzero((others.label == own.label[i]) & (others.row != own.row[i]))
                (found, scores), = others.best(same, own, i, [ANY_SCORE], positives)
                out += zip([own.row[i]] * len(found), others.vec_id[found], others.row[found], scores)
        return _table(out, ["row", "positive_id", "positive_row", "positive_score"])

    def find_negatives(asked: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and block.num_rows:
            own, others = Block.of(asked), Block.of(block)
            for i, known in enumerate(asked.column("positives").to_pylist()):
                ranges = [(-(-percent[0] * p["positive_score"] // 100), percent[1] * p["positive_score"] // 100) for p in known]
                unlike = np.flatnonzero(others.label != own.label[i])
                for p, (found, scores) in zip(known, others.best(unlike, own, i, ranges, negatives)):
                    out += zip([own.row[i]] * len(found), [own.vec_id[i]] * len(found), [p["positive_row"]] * len(found), [p["positive_id"]] * len(found),
                               [p["positive_score"]] * len(found), others.vec_id[found], scores)
        return _table(out, ["row", "anchor_id", "positive_row", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = _in_blocks(anchors, rows, block_rows, find_positives, "row bigint, positive_id bigint, positive_row bigint, positive_score bigint")
    best = _first(near, ["row"], "positive_id", "positive_score", positives).groupBy("row").agg(
        F.collect_list(F.struct("positive_row", "positive_id", "positive_score")).alias("positives"))
    matched = materialize(anchors.join(best, "row"), "anchors")
    hard = _in_blocks(matched, rows, block_rows, find_negatives,
                      "row bigint, anchor_id bigint, positive_row bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _first(hard, ["row", "positive_row"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(map(int, x), pa.int64()) for x in columns], names)
