"""Whitening and hard negatives against plain numpy, on invented vectors."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm.negatives import mine_hard_negatives
from matchday.llm.whitening import by_component, whiten

SCHEMA = "vec_id bigint, embedding array<double>, label int, n bigint"
ODD = [(9001, None, 1, 0), (9002, [0.1, None, 0.2, 0.3, 0.4, 0.5], 1, 0), (9003, [float("nan")] * 6, 1, 0),
       (9004, [float("-inf")] * 6, 1, 0), (9005, [1.0], 1, 0), (9006, [1e30] * 6, 1, 0), (9007, [], 1, 0)]


@pytest.fixture(scope="module")
def points():
    """Correlated vectors; a third are equal, as with one text copied very often."""
    rng = np.random.default_rng(8)
    found = rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) / 4
    found[::3] = found[0]
    return found


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = [(i, p.tolist(), i % 4, 0) for i, p in enumerate(points)]
    return spark.createDataFrame(rows + ODD + [(8000, [0.0] * 6, None, 0)], SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_against_numpy(vectors, points, weigh_copies):
    x = np.floor(64 * np.vstack([points, np.zeros(6)])).astype(int) + 100
    fit = x if weigh_copies else np.unique(x, axis=0)
    variances = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    found = defaultdict(dict)
    for r in by_component(whiten(vectors, components=4, shift=100, weigh_copies=weigh_copies)).collect():
        found[r.vec_id][r.component] = r
    assert set(found) == {*range(900), 8000} and all(set(v) == {1, 2, 3, 4} for v in found.values())
    away = len(fit) * x - fit.sum(0)
    order = [*range(900), 8000]
    assert [found[i][1].deviation for i in order] == (away**2).sum(1).tolist()
    assert {r.n for v in found.values() for r in v.values()} == {len(fit)}
    assert found[5][2].explained == pytest.approx(variances[1] / variances.sum(), rel=1e-9)
    assert found[5][1].identity_error < 1e-9
    white = np.array([[found[i][c].whitened for c in range(1, 5)] for i in order])
    plain = (x - fit.mean(0)) @ np.linalg.eigh(np.cov(fit.T, bias=True))[1][:, ::-1][:, :4] / np.sqrt(variances[:4])
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-9)


def test_whitening_keeps_only_directions_with_variance(spark):
    flat = spark.createDataFrame([(None, [1.0, float(i % 3), 2.0]) for i in range(9)], "vec_id bigint, embedding array<double>")
    rows = whiten(flat).collect()
    assert len(rows) == 9 and {len(r.whitened) for r in rows} == {1} and {r.n for r in rows} == {3}
    assert {len(r.whitened) for r in whiten(flat.where("embedding[1] = 0")).collect()} == {0}
    assert whiten(flat.limit(0)).count() == 0


def test_deviations_beyond_a_long_stay_exact(spark):
    far = spark.createDataFrame([(i, [i * 3e5, -i * 2e5]) for i in range(4)], "vec_id bigint, embedding array<double>")
    x = np.array([[i * 300_000 * 4096, -i * 200_000 * 4096] for i in range(4)], object)
    want = {i: int(((4 * x[i] - x.sum(0)) ** 2).sum()) for i in range(4)}
    assert {r.vec_id: int(r.deviation) for r in whiten(far, cells=4096).collect()} == want and max(want.values()) > 2**63


def _plain_negatives(points, labels, anchors, positives, negatives):
    x = np.floor(256 * points).astype(int)
    found = []
    for a in anchors:
        scores = (x @ x[a]).tolist()
        ranked = sorted((i for i in range(len(x)) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:positives]:
            fitting = [i for i in ranked if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fitting[:negatives], 1)]
    return found


def test_hard_negatives_against_brute_force(vectors, points):
    found = mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, positives=3, negatives=7, block_rows=130).collect()
    want = _plain_negatives(points, [i % 4 for i in range(900)], range(0, 900, 50), 3, 7)
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 100


def test_hard_negatives_of_odd_rows(spark, vectors):
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    alone = vectors.where("vec_id in (1, 2, 3)")
    assert mine_hard_negatives(alone, F.col("vec_id") == 1).count() == 0
    pair = spark.createDataFrame([(1, [1.0, 0.0], 0, 0)] * 2 + [(2, [0.5, 0.0], 1, 0)], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(pair, F.col("vec_id") == 1).collect()] == [(1, 1, 1, 2, 65536, 32768)] * 2
