"""Session helpers: a shared scratch location and the adaptive-execution settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from matchday.sources import fs

# Runtime SQL settings that make the plans robust at scale: adaptive execution
# re-plans joins from real stage sizes, splits skewed join partitions (one
# player can hold a large share of all appearances) and coalesces small
# shuffle partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# Workspaces made by this process; only these are ever removed.
_WORKSPACES: list[str] = []


def apply_adaptive_settings(spark: SparkSession) -> None:
    """Turn on adaptive query execution and skew-join splitting for this session."""
    for k, v in ADAPTIVE_SETTINGS.items():
        spark.conf.set(k, v)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Hold these runtime SQL settings for the length of a block, then restore the former ones."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session on one machine (master ``local`` or ``local[n]``) that names none
    gets a fresh local folder, registered as its checkpoint directory. On a
    cluster such a folder would be another one on every executor, so there the
    setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="matchday-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the scratch root for one job run."""
    path = f"{scratch_root(spark)}/matchday-{label}-{uuid.uuid4().hex[:12]}"
    _WORKSPACES.append(path)
    return path


def release_workspaces(spark: SparkSession) -> int:
    """Delete every workspace this process made; call it once their results are written elsewhere.

    Returns the number of workspaces let go. DataFrames that still read them fail afterwards.
    """
    released = len(_WORKSPACES)
    while _WORKSPACES:
        fs.delete_own(spark, _WORKSPACES.pop())
    return released


def materialize(df, label: str):
    """Write ``df`` once as Parquet into a fresh workspace folder and return a scan of it.

    Cuts lineage for results that several later jobs read; unlike
    ``DataFrame.checkpoint`` the input is computed only once, and the copy
    lives in the shared checkpoint folder, so it survives losing executors.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
