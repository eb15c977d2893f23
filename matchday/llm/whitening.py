"""Whitening of embeddings: decorrelated components of variance one.

Embeddings are first cut to cells, so that near-identical ones share one vector of whole numbers. These
distinct vectors are the rows of the fit; each weighs one, or as much as it has copies. Sums over whole
numbers are exact, and the covariance comes from products of vectors already centred, summed per task.
Each distinct vector is whitened once and joined back to its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.batches import map_batches
from matchday.llm.vectors import finite_vectors, in_cells, lists, matrix
from matchday.session import materialize

VECTORS_AT_ONCE = 4096
# A vector with over one in this many of all rows is common; there can be no more of them than that.
COMMON = 1000
# Directions whose variance is a smaller share of the largest one are rounding errors.
NO_VARIANCE = 1e-10


def _added_up(points: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(weights, vectors)`` over all slices of ``points``, first within each task and then by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in (b.slice(at, VECTORS_AT_ONCE) for b in batches for at in range(0, b.num_rows, VECTORS_AT_ONCE)):
            found = part(batch.column("weight").to_numpy(), matrix(batch.column(column))).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "value"])

    cells = points.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy()


def _covariance(points: DataFrame, column: str, total: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance with divisor ``total``; vectors are centred before they are multiplied."""
    def products(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        centred = (rows * total - sums) / total
        return centred.T @ (centred * weights[:, None])

    return _added_up(points, column, products, "double").reshape(len(sums), -1) / total


def _squared_lengths(away: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers."""
    if float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] < 2**63:
        return pa.array((away**2).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in away.tolist()], pa.decimal128(38, 0))


def _with_copies(rows: DataFrame, whitened: DataFrame, count: int) -> DataFrame:
    """Join whitened vectors back to all their rows; common ones are few and go to every task instead of being shuffled."""
    common = F.broadcast(whitened.where(F.col("copies") * COMMON > count))
    others = rows.join(common.select("x"), "x", "left_anti").join(whitened.where(F.col("copies") * COMMON <= count), "x")
    return rows.join(common, "x").unionByName(others)


def whiten(vectors: DataFrame, components: int = 16, cells: int = 64, shift: int = 0, weigh_copies: bool = False) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``) with its ``whitened`` components.

    Other columns are ``n``, the total weight of the fit; ``deviation``, the exact squared length of ``n``
    times the cut vector minus the sum of all; ``explained``, the share of each component in the whole
    variance; and ``identity_error``, the largest difference between the covariance of the whitened vectors
    and the identity. Components are ordered by falling variance, and there are fewer than ``components``
    where the vectors have fewer directions with any. Rows that ``finite_vectors`` leaves out are not
    returned. Repeated rows are returned each, and so are rows without ``vec_id``; an empty table gives no rows.
    """
    rows = materialize(finite_vectors(vectors, "vec_id").select("vec_id", in_cells(cells, shift).alias("x")), "cut-vectors")
    distinct = rows.groupBy("x").agg(F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("bigint")), "distinct-vectors")
    total, count = distinct.agg(F.sum("weight"), F.sum("copies")).first()
    fields = ("n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    if not total:
        return vectors.sparkSession.createDataFrame([], f"vec_id {dict(rows.dtypes)['vec_id']}, {fields}")
    sums = _added_up(distinct, "x", lambda weights, x: weights @ x, "bigint")
    variances, directions = np.linalg.eigh(_covariance(distinct, "x", total, sums))
    falling = np.argsort(-variances, kind="stable")[:components]
    falling = falling[variances[falling] > NO_VARIANCE * variances.max()]
    explained = variances[falling] / variances.sum() if len(falling) else variances[falling]
    scaled = directions[:, falling] / np.sqrt(variances[falling])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        away = matrix(batch.column("x")) * total - sums
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("x", "copies", "weight")), _squared_lengths(away), lists(away / total @ scaled)],
                                          ["x", "copies", "weight", "deviation", "whitened"])

    whitened = materialize(map_batches(distinct, work, "x array<bigint>, copies bigint, weight bigint, deviation decimal(38,0), whitened array<double>",
                                       rows=VECTORS_AT_ONCE), "whitened-vectors")
    error = 0.0
    if len(falling):
        centre = _added_up(whitened, "whitened", lambda weights, y: weights @ y, "double")
        error = float(np.abs(_covariance(whitened, "whitened", total, centre) - np.eye(len(falling))).max())
    return _with_copies(rows, whitened, count).select(
        "vec_id", F.lit(total).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*(F.lit(float(x)) for x in explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def by_component(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1, of what ``whiten`` returns."""
    each = whitened.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("bigint").alias("deviation"),
                       "of.whitened", "of.explained", "identity_error")
