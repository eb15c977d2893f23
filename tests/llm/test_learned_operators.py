"""Learned operators: held-out accuracy, and recall against brute force, on invented rows."""

import random

import numpy as np
import pytest

from matchday.llm.neighbours import Router, fit_router, learn_router, nearest_neighbours
from matchday.llm.outliers import apply_quality_rules
from matchday.llm.quality_model import score_quality
from matchday.llm.toxicity import score_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose, a fifth of it spoilt by symbols; a quarter holds an invented insult in many spellings."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(500):
        text = rng.choices(words, k=rng.randint(60, 200))
        toxic = i % 4 == 0
        for at in range(0, len(text), 15) if toxic else ():
            text[at] = "zgrumpk" + rng.choice(["", "s", "er", "ish", "o"]) + str(rng.randint(0, 9))
        good = i % 5 > 0
        rows.append((i, " ".join(text if good else [w + "###" for w in text]), "xx", None if i % 2 else "s", int(good), int(toxic)))
    rows += [(900, None, None, None, None, None), (901, "", "xx", "s", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, quality int, toxic int").cache()


@pytest.mark.parametrize("work, label, unknown", [(score_quality, "quality", 1 / 2), (score_toxicity, "toxic", 1 / 3)])
def test_scores_of_texts_without_labels(labelled, work, label, unknown):
    docs = labelled.select("doc_id", "text", "lang", "source")
    scores = {r.doc_id: r.score for r in work(docs, labelled.where("doc_id % 3 > 0").select("doc_id", label)).collect()}
    held = [r for r in labelled.where("doc_id % 3 = 0 and doc_id < 900").collect()]
    assert np.mean([(scores[r.doc_id] >= 0.5) == r[label] for r in held]) > 0.95
    assert len(scores) == 502 and all(0 <= x <= 1 for x in scores.values())
    unlabelled = work(docs, labelled.limit(0).select("doc_id", label)).collect()
    assert [r.score for r in unlabelled] == pytest.approx([unknown] * 502)
    assert work(docs.limit(0), labelled.select("doc_id", label)).count() == 0


def test_outliers_are_rejected_and_prose_kept(labelled):
    rows = apply_quality_rules(labelled).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert not kept[900] and not kept[901]
    assert all(kept[r.doc_id] == bool(r.quality) for r in labelled.where("doc_id < 900").collect())
    assert apply_quality_rules(labelled.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2500, 8)).round(3)
    points[100:180] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), count=10, block_rows=300).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 2500, 100):
        apart = np.sqrt(((points - points[i]) ** 2).sum(1))
        apart[i] = np.inf
        want = np.lexsort((np.arange(len(points)), apart))[:10].tolist()
        hits += len(set(want) & set(found[i]))
    assert set(found) == set(range(0, 2500, 100)) and hits >= 0.9 * 250
    assert found[0] == list(range(100, 110))


def test_queries_in_nearly_empty_parts_find_enough(spark):
    """Vectors made up to lie in one large heap of equal ones and in small, distant groups."""
    rng = np.random.default_rng(5)
    small = [rng.normal(size=8) * 50 + rng.normal(size=8) * 0.01 for _ in range(6)]
    points = np.concatenate([np.ones((1900, 8)), *(x + rng.normal(size=(3, 8)) * 0.01 for x in small)])
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id >= 1900"), count=10).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(1900, 1918), 10)


def test_queries_visit_parts_until_these_hold_enough():
    router = Router(np.zeros(1), 1.0, np.ones((1, 1)), np.array([[0.0, 0, 0, 0], [4, 3, 2, 1]]))
    visited = [x.tolist() for x in router.parts_holding(np.ones((1, 1)), np.array([3, 0, 7, 90]), 10)]
    assert visited == [[0, 1, 2]]


def test_few_vectors_are_partitioned_too(spark):
    points = np.random.default_rng(6).normal(size=(500, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    assert nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), count=10).count() == 50
    assert len(set(learn_router(vectors, 16, 8_000).parts(points, 1)[:, 0])) > 1
    assert nearest_neighbours(vectors.limit(0), vectors, count=10).count() == 0


@pytest.mark.parametrize("size", [0, 1, 10, 11, 12, 25])
def test_a_router_for_very_few_points(size):
    points = np.random.default_rng(7).normal(size=(size, 4))
    assert 1 <= fit_router(points, 16).visits <= 2
