"""Vectors in tables and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger entries count as damaged, so that whole numbers made of the others can be added up exactly.
LARGEST_ENTRY = 1 << 20


def finite_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``embedding`` as doubles, of rows with a whole vector.

    Rows take no part if their vector is NULL, has another length than most, or holds an entry that is
    NULL, not finite or of an absolute value of ``LARGEST_ENTRY`` or more. Zero vectors stay.
    """
    wide = vectors.select(*keep, F.col("embedding").cast("array<double>").alias("embedding")).where("size(embedding) > 0")
    wide = wide.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST_ENTRY, F.lit(False))))
    usual = wide.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return wide.where(F.size("embedding") == (usual["length"] if usual else 0))


def in_cells(cells: int, shift: int = 0):
    """Each entry of ``embedding`` as the whole number of the cell it lies in, with ``cells`` cells to a unit."""
    return F.transform("embedding", lambda x: F.floor(x * cells) + shift)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
