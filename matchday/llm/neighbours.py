"""Approximate nearest neighbours by learned partitions.

On a sample of the vectors the neighbour graph is cut into balanced parts, so that most neighbours share
a part. A small classifier then learns to tell a vector's part and the parts of its neighbours. It sends
every vector to its most probable part and every query to several, whose vectors are compared exactly.
How many parts a query needs is measured on the sample against brute force; where these hold too few
vectors, it goes on to the next most probable ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.batches import hashed_sample, map_batches
from matchday.llm.vectors import matrix
from matchday.session import materialize


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _neighbour_graph(points: np.ndarray, neighbours: int) -> np.ndarray:
    """Row numbers of the nearest other points of each point."""
    squares = (points**2).sum(1)
    found = []
    for at in range(0, len(points), 1000):
        apart = squares - 2 * points[at:at + 1000] @ points.T
        apart[np.arange(len(apart)), at + np.arange(len(apart))] = np.inf
        found.append(np.argpartition(apart, neighbours - 1, axis=1)[:, :neighbours].copy())
    return np.concatenate(found)


def _balanced_parts(graph: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """Move points to the part of most of their neighbours, and away from parts above the even size."""
    label = rng.permutation(len(graph)) % parts
    even = len(graph) / parts
    for _ in range(rounds):
        votes = np.zeros((len(graph), parts))
        np.add.at(votes, (np.arange(len(graph))[:, None], label[graph]), 1)
        np.add.at(votes, (graph, label[:, None]), 1)
        crowded = np.bincount(label, minlength=parts) / even - 1
        wish = (votes - graph.shape[1] * np.maximum(crowded, -0.5)).argmax(1)
        moving = rng.random(len(graph)) < 0.4
        label = np.where(moving, wish, label)
    return label


@dataclass
class Router:
    """A classifier with one hidden layer over centred vectors, and the number of parts that a query visits."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray
    visits: int = 1

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        inner = np.maximum((vectors - self.centre) * self.scale @ self.hidden, 0)
        return _softmax(np.column_stack([inner, np.ones(len(inner))]) @ self.output)

    def parts(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        return np.argsort(-self.chances(vectors), axis=1, kind="stable")[:, :visits]

    def parts_holding(self, vectors: np.ndarray, sizes: np.ndarray, count: int) -> list[np.ndarray]:
        """The parts that each query visits: as many as usual, and more until their ``sizes`` add up to ``count``."""
        order = self.parts(vectors, len(sizes))
        enough = (sizes[order].cumsum(1) < count).sum(1) + 1
        return [row[:n] for row, n in zip(order, np.maximum(enough, self.visits))]


def fit_router(points: np.ndarray, parts: int, recall: float = 0.97, neighbours: int = 10, epochs: int = 25, seed: int = 3) -> Router:
    """Partition the points' neighbour graph, train the classifier, and choose the visits that reach ``recall``.

    There are at most ``parts`` parts, of a hundred points or more where that leaves at least two.
    The last fifth of the points is kept out of training and serves as queries for that choice.
    """
    parts = min(parts, max(2, len(points) // 100))
    rng = np.random.default_rng(seed)
    centre = points.mean(0) if len(points) else np.zeros(points.shape[1])
    scale = 1 / max(float((points - centre).std()) if len(points) else 1.0, 1e-30)
    width = 128
    router = Router(centre, scale, rng.normal(0, (2 / points.shape[1]) ** 0.5, (points.shape[1], width)), np.zeros((width + 1, parts)))
    if parts == 1 or len(points) <= neighbours:
        router.visits = parts
        return router
    graph = _neighbour_graph(points, neighbours)
    label = _balanced_parts(graph, parts, rng)
    aims = np.eye(parts)[label] * 0.5 + np.eye(parts)[label[graph]].mean(1) * 0.5
    learned = len(points) * 4 // 5
    inputs = (points - centre) * scale
    moments = [np.zeros_like(router.hidden), np.zeros_like(router.output)]
    for epoch in range(epochs):
        order = rng.permutation(learned)
        for at in range(0, learned, 256):
            rows = order[at:at + 256]
            before = inputs[rows] @ router.hidden
            inner = np.column_stack([np.maximum(before, 0), np.ones(len(rows))])
            wrong = (_softmax(inner @ router.output) - aims[rows]) / len(rows)
            slopes = inputs[rows].T @ (wrong @ router.output[:-1].T * (before > 0)), inner.T @ wrong
            for weights, moment, slope in zip((router.hidden, router.output), moments, slopes):
                moment *= 0.9
                moment += slope
                weights -= 0.1 * (1 - epoch / epochs) * moment
    home = router.parts(points, 1)[:, 0]
    order = router.parts(points[learned:], parts)
    place = np.argsort(order, axis=1)[np.arange(len(order))[:, None], home[graph[learned:]]]
    reached = np.bincount(place.ravel(), minlength=parts).cumsum() / place.size
    router.visits = int(np.searchsorted(reached, recall) + 1)
    router.visits = min(router.visits, parts)
    return router


def learn_router(vectors: DataFrame, parts: int, sample: int) -> Router:
    """Fit a router in one task to about ``sample`` of the ``vectors``, picked by a hash of their id."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("embedding", pa.list_(pa.float64()))]))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_router(matrix(rows["embedding"]), parts))])], ["router"])

    chosen = hashed_sample(vectors, "vec_id", sample).select("embedding").repartition(1)
    return pickle.loads(chosen.mapInArrow(fit, "router binary").first()["router"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without NULL, zero and non-finite vectors and those of an odd length."""
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    wide = wide.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    usual = wide.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return wide.where(F.size("embedding") == (usual["length"] if usual else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.zeros((0, 1))


def _nearest(queries: pd.DataFrame, block: pd.DataFrame, count: int) -> Iterator[pd.DataFrame]:
    """The ``count`` nearest other rows of the block for each query, by distance and then by id."""
    ids, points = block["vec_id"].to_numpy(), _matrix(block["embedding"])
    squares = (points**2).sum(1)
    for at in range(0, len(queries), 512):
        own, some = queries["vec_id"].to_numpy()[at:at + 512], _matrix(queries["embedding"].iloc[at:at + 512])
        apart = squares - 2 * some @ points.T
        apart[own[:, None] == ids] = np.inf
        last = np.partition(apart, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
        # Products round differently from differences; whatever may tie with the last one is compared exactly.
        slack = 1e-12 * ((some**2).sum(1) + squares.max())
        for query, vector, row, limit in zip(own, some, apart, last + slack):
            near = np.flatnonzero((row <= limit) & np.isfinite(row))
            exact = np.sqrt(((points[near] - vector) ** 2).sum(1))
            first = np.lexsort((ids[near], exact))[:count]
            yield pd.DataFrame({"query_id": query, "vec_id": ids[near][first], "score": exact[first]})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, parts: int = 16, sample: int = 8_000,
                       block_rows: int = 20_000) -> DataFrame:
    """The ``count`` nearest vectors of each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding`` of one usual length; a query never finds the rows with its own id. Ties go to
    the smaller ``vec_id``. Vectors that are NULL, zero, not finite or of another length than most take no
    part. The partitions are learned from about ``sample`` vectors, picked by a hash of their id; every
    vector is indexed. Vectors and queries of a part meet in blocks of about ``block_rows`` rows, so a part
    of any size, also one of equal vectors, is spread over many tasks.
    """
    vectors = materialize(usable_vectors(vectors), "vectors")
    id_type = dict(vectors.dtypes)["vec_id"]
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    router = vectors.sparkSession.sparkContext.broadcast(learn_router(vectors, parts, sample))

    def routed(rows: DataFrame, choose: Callable[[np.ndarray], Iterable[np.ndarray]]) -> DataFrame:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            chosen = choose(_matrix(batch.column("embedding").to_pandas())) if batch.num_rows else []
            return pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("embedding"), pa.array([x.tolist() for x in chosen], pa.list_(pa.int32()))],
                ["vec_id", "embedding", "parts"])
        return (map_batches(rows, work, f"vec_id {id_type}, embedding array<double>, parts array<int>", rows=4096)
                .select("vec_id", "embedding", F.explode("parts").alias("part")))

    base = materialize(routed(vectors, lambda points: router.value.parts(points, 1)), "routed-vectors")
    # A query may have its own id in every part, so one id of each does not count.
    sizes = np.zeros(router.value.output.shape[1], np.int64)
    for row in base.groupBy("part").agg(F.countDistinct("vec_id").alias("ids")).collect():
        sizes[row["part"]] = row["ids"] - 1
    asked = materialize(routed(usable_vectors(queries), lambda points: router.value.parts_holding(points, sizes, count)), "routed-queries")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    counts = blocks(base, "base_blocks").join(blocks(asked, "query_blocks"), "part")
    placed = base.join(counts, "part").select(
        "vec_id", "embedding", "part", F.pmod(F.xxhash64("vec_id"), "base_blocks").cast("int").alias("base_block"),
        F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block"))
    spread = asked.join(counts, "part").select(
        "vec_id", "embedding", "part", F.explode(F.sequence(F.lit(0), F.col("base_blocks") - 1)).alias("base_block"),
        F.pmod(F.xxhash64("vec_id"), "query_blocks").cast("int").alias("query_block"))
    keys = ["part", "base_block", "query_block"]

    def compare(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = list(_nearest(some, block, count)) if len(some) and len(block) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = spread.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(compare, f"query_id {id_type}, vec_id {id_type}, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
