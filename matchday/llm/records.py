"""Token ids in length-delimited binary files with a separate offset index.

A record is framed as: its length (unsigned 64 bit), the masked checksum of these eight bytes, the ids,
and the masked checksum of the ids; all little-endian, checksums CRC-32C. This is the framing of TFRecord
files, so their readers can open these. Ids take two bytes each where the vocabulary allows it.

Tasks write files of their own into a shared folder and return the index rows for them. The index is
committed by Spark and alone says which files count, so files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.batches import map_batches
from matchday.llm.chunks import word_encoder

LANE = 512
CASTAGNOLI = 0x82F63B78
TEXTS_AT_ONCE = 1024


def _advance(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """The checksum of every pair of bytes, and what 1, 2, 4, 8 ... zero bytes make of a checksum."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = byte >> 1 ^ np.where(byte & 1, np.uint32(CASTAGNOLI), np.uint32(0))
    value = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    zeros = [byte[value & 255] ^ value >> 8]
    for _ in range(40):
        zeros.append(_advance(zeros[-1], zeros[-1]))
    pair = np.arange(65536, dtype=np.uint32)
    pair = byte[pair & 255] ^ pair >> 8
    return byte[pair & 255] ^ pair >> 8, zeros


def _after_zeros(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Each checksum after its number of zero bytes."""
    for power, table in enumerate(_crc_tables()[1]):
        if not (zeros >> power).any():
            break
        crc = np.where(zeros >> power & 1, _advance(table, crc), crc)
    return crc


def masked_checksums(parts: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each non-empty byte string.

    All strings are cut into lanes of equal length, aligned at their ends, and the lanes are run through
    the table side by side; zero bytes in front of a string do not change its checksum before the start
    value is added.
    """
    sizes = np.array([len(x) for x in parts], np.int64)
    lanes = -(-sizes // LANE)
    padded = b"".join(x for part, size, n in zip(parts, sizes.tolist(), lanes.tolist()) for x in (bytes(n * LANE - size), part))
    columns = np.ascontiguousarray(np.frombuffer(padded, "<u2").reshape(-1, LANE // 2).T)
    pairs = _crc_tables()[0]
    crc = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        crc = pairs[(crc ^ column) & 65535] ^ crc >> 16
    ends = lanes.cumsum()
    crc = _after_zeros(crc, LANE * (np.repeat(ends, lanes) - 1 - np.arange(len(crc))))
    crc = ~(np.bitwise_xor.reduceat(crc, ends - lanes) ^ _after_zeros(np.full(len(parts), 0xFFFFFFFF, np.uint32), sizes))
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def framed(parts: list[bytes]) -> list[bytes]:
    """Each byte string as a record."""
    heads = [len(x).to_bytes(8, "little") for x in parts]
    checks = masked_checksums(heads + parts).astype("<u4")
    return [b"".join((head, checks[i].tobytes(), part, checks[i + len(parts)].tobytes())) for i, (head, part) in enumerate(zip(heads, parts))]


def unframed(records: list[bytes]) -> list[bytes]:
    """The contents of whole records; a damaged record raises."""
    parts = [x[12:-4] for x in records]
    if framed(parts) != records:
        raise ValueError("a record does not match its length or checksums")
    return parts


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text, add ``end_id``, and write the ids to files in ``folder`` in ascending ``doc_id`` order.

    Returns the index, stored as Parquet in ``folder``: ``doc_id``, ``file``, ``position`` and ``size`` of
    the record there, ``width`` (bytes of an id), ``n_tokens`` and ``start`` (ids of all documents before
    it). A NULL or empty text is its ``end_id`` alone; rows without ``doc_id`` come first, and rows that
    share one lie next to each other. Executors must be able to open ``folder`` and ``tokenizer``.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tfrecord"
        files, path = _open(folder)
        files.create_dir(path, recursive=True)
        position = start = 0
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
                encoded = encoder.encode(batch.column("text"))
                ids, ends = encoded.values.to_numpy(), encoded.offsets.to_numpy()
                kind = "<u2" if ids.max(initial=end_id) < 65536 else "<u4"
                width = np.dtype(kind).itemsize
                raw, last = ids.astype(kind).tobytes(), np.array([end_id], kind).tobytes()
                records = framed([raw[a * width:b * width] + last for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())])
                out.write(b"".join(records))
                sizes, tokens = np.array([len(x) for x in records]), np.diff(ends) + 1
                columns = (np.full(len(sizes), width), position + sizes.cumsum() - sizes, sizes, tokens, start + tokens.cumsum() - tokens)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([name] * len(sizes)), *(pa.array(x, pa.int64()) for x in columns)],
                                                 ["doc_id", "file", "width", "position", "size", "n_tokens", "start"])
                position, start = position + int(sizes.sum()), start + int(tokens.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, file string, width bigint, position bigint, size bigint, n_tokens bigint, start bigint"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index-by-file")
    index = spark.read.parquet(f"{folder}/index-by-file")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total")).select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").select("doc_id", "file", "position", "size", "width", "n_tokens", (F.col("start") + F.col("before")).alias("start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and the ``ids`` (little-endian unsigned 32-bit numbers) of the records that ``index`` names.

    The index may be filtered or shuffled first. Lengths and checksums are verified.
    """
    return map_batches(index, lambda batch: pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("start"), pa.array(_ids(batch, folder), pa.binary())], ["doc_id", "start", "ids"]),
        f"doc_id {dict(index.dtypes)['doc_id']}, start bigint, ids binary", rows=TEXTS_AT_ONCE)


def checksum_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records back as ``read_records`` does, but return only ``n_tokens`` and ``ids_crc32`` of their ids."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _ids(batch, folder)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(crc32, ids), pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(index, work, f"doc_id {dict(index.dtypes)['doc_id']}, start bigint, n_tokens bigint, ids_crc32 bigint", rows=TEXTS_AT_ONCE)


def _ids(batch: pa.RecordBatch, folder: str) -> list[bytes]:
    files, path = _open(folder)
    records, name, source = [], None, None
    places = zip(*(batch.column(c).to_pylist() for c in ("file", "position", "size")))
    for file, position, size in places:
        if file != name:
            if source:
                source.close()
            name, source = file, files.open_input_file(f"{path}/{file}")
        records.append(source.read_at(size, position))
    source.close()
    return [np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x, width in zip(unframed(records), batch.column("width").to_pylist())]
