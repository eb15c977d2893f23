"""The operators applied to whole tables, with the settings used in production.

Each query takes a Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.mixture import pack_mixture
from matchday.llm.negatives import mine_hard_negatives
from matchday.llm.neighbours import nearest_neighbours
from matchday.llm.outliers import apply_quality_rules
from matchday.llm.packing import pack_documents
from matchday.llm.pieces import encode_and_decode
from matchday.llm.quality_model import score_quality
from matchday.llm.records import checksum_records, write_records
from matchday.llm.sharding import balanced_shards
from matchday.llm.simhash import near_duplicates
from matchday.llm.toxicity import score_toxicity
from matchday.llm.whitening import by_component, whiten
from matchday.session import new_workspace

GOOD_QUALITY = 0.7
TOXIC = 0.5


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    found = near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned without the labels of fold 2 of 4."""
    labels = _table(spark, base_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = score_quality(_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def neighbours_of_hundredth_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of each vector whose id is divisible by 100."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), count=10)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096)


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text decoded from them."""
    encoded = encode_and_decode(_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of fold 0 of 5."""
    labels = _table(spark, base_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = score_toxicity(_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return apply_quality_rules(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token ids in binary record files, read back and summed up."""
    folder = new_workspace(spark, "token-records")
    index = write_records(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=0)
    return checksum_records(index, folder)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    placed = balanced_shards(_table(spark, base_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding, fitted to the distinct ones."""
    return by_component(whiten(_table(spark, base_dir, "embeddings"), components=16, cells=64, shift=1_000_000))


def mixed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, each with the sources' shares of the whole."""
    pieces = pack_mixture(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of the labelled vectors whose id is divisible by 100."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=10)
