"""The corpus stages on rows without an id and with repeated ids."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def prose(seed, spoilt=""):
    """Invented words; every text of another seed is far from this one."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) + spoilt * (i % 5 == 0) for i in range(120))


def kept(spark, stage, rows, folder=""):
    docs = spark.createDataFrame([(i, text, "xx", "s") for i, text in rows], SCHEMA)
    found = stage(spark, docs, str(folder))
    assert found.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in found.collect())


def test_quality_rules_judge_each_row(spark):
    good = [(i % 40, prose(i)) for i in range(80)] + [(None, prose(80))]
    assert kept(spark, corpus_pipeline.quality_rules, [*good, (3, "too short"), (None, "too short")]) == Counter(good)


def test_toxicity_judges_each_row(spark, tmp_path):
    # The insult is made up for this test.
    clean, toxic = [(i, prose(i)) for i in range(200)], [(i, prose(i, " zgrumpk")) for i in range(200, 300)]
    spark.createDataFrame([(i, int(i >= 200)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    more = [(500, prose(500)), (None, prose(501))]
    rejected = [(500, prose(502, " zgrumpk")), (None, prose(503, " zgrumpk"))]
    assert kept(spark, corpus_pipeline.toxicity, [*clean, *toxic, *more, *rejected], tmp_path) == Counter([*clean, *more])


@pytest.mark.parametrize("ids, first", [((7, 7, 7), 7), ((None, None), None), ((None, 9, 8, 8), 8)])
def test_one_row_of_each_near_duplicate_group_stays(spark, ids, first):
    other = (7, prose(2))
    assert kept(spark, corpus_pipeline.near_duplicate_removal, [*((i, prose(1)) for i in ids), other]) == Counter([(first, prose(1)), other])


def test_all_stages_on_unlabelled_and_empty_tables(spark, tmp_path):
    """Without labels nothing counts as toxic; a column that is called like the stages' own key is kept."""
    rows = [(i, prose(i % 70), "xx", "s", i) for i in range(90)] + [(200, None, None, None, 1), (201, "", "xx", "s", 2)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, row_key int")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / name / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert {r.doc_id for r in packed} == set(range(70)) and len(packed) == 70
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
    kept_keys = corpus_pipeline.toxicity(spark, docs, str(tmp_path / "some"))
    assert {r.row_key for r in kept_keys.collect()} == {r[4] for r in rows}
