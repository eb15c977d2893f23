"""From raw documents to packed training sequences.

Each stage takes the Spark session, the documents that the stage before it kept, and the folder of the
tables; the next stage reads its result back from Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.outliers import apply_quality_rules
from matchday.llm.packing import pack_documents
from matchday.llm.queries import TOXIC, tokenizer_file
from matchday.llm.simhash import near_duplicates
from matchday.llm.toxicity import score_toxicity
from matchday.session import materialize


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own, as ids may be missing or repeated, and its name, which no column has yet.

    They are written, so that the keys stay the same.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def _without(rows: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among the rejected ones, without their key.

    The keys are written first, so that Spark knows their size and can leave the texts where they are.
    """
    return rows.join(materialize(rejected.select(key), "rejected-rows"), key, "left_anti").drop(key)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that break a fixed limit, as NULL and empty ones do, or lie far outside their language and source."""
    rows, key = _with_row_key(docs)
    verdicts = apply_quality_rules(rows.withColumn("doc_id", F.col(key)))
    return _without(rows, verdicts.where("not kept").select(F.col("doc_id").alias(key)), key)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the classifier, trained on all labels, takes for toxic; NULL and empty ones stay, and all if there are no labels."""
    rows, key = _with_row_key(docs)
    scores = score_toxicity(rows, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"), key=key)
    return _without(rows, scores.where(scores["score"] >= TOXIC), key)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, or any if none has an id.

    NULL and empty texts are one group.
    """
    rows, key = _with_row_key(docs)
    # Structs compare field by field and NULL comes first, so rows without an id come last.
    ordered = F.struct(F.when(F.col("doc_id").isNull(), True).alias("unnamed"), "doc_id", key)
    found = near_duplicates(rows.select(ordered.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    return _without(rows, found.where("doc_id != component_id").select(f"doc_id.{key}"), key)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicate_removal),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; every stage's result is written once."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
