"""Encoding to and decoding from the ids of a sentencepiece model."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.batches import map_batches
from matchday.llm.chunks import piece_encoder, piece_processor


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them, for every row of ``docs``.

    The ids are those that the library gives for the whole text, without begin or end ids. ``model``
    is a path that every executor can open. A NULL or empty text has no ids and decodes to an empty text.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = piece_encoder(model).encode(batch.column("text"))
        decoded = piece_processor(model).decode(ids.to_pylist())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, decoded string")
