"""Row-to-row work in Python over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = ROWS_AT_ONCE) -> DataFrame:
    """Apply ``work`` to slices of at most ``rows`` rows, so that Python holds few texts at a time.

    ``work`` gets the columns of ``df`` and returns those of ``schema``, with any number of rows.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield work(batch.slice(at, rows))

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL reads as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def as_texts(column: pa.Array) -> list[str]:
    """The texts of a string column; NULL reads as empty."""
    return [x or "" for x in column.to_pylist()]


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows picked by a hash of ``key``, and never over a tenth more; all of them where there are fewer.

    Every partition drops its other rows by itself, so that nothing is sorted or gathered. ``df`` is read twice.
    """
    share = rows / max(1, df.count())
    picked = F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(min(1.0, share) * (1 << 40))
    return df.where(picked).limit(rows * 11 // 10)
