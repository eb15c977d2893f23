"""Contract-checked, described, atomic publishing of model outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.contract import enforce_contract
from matchday.operators.incremental import Change
from matchday.schemas import DESCRIPTIONS, MODEL_CONTRACTS, struct
from matchday.session import new_workspace
from matchday.sources import fs
from matchday.sources.tables import JointRelease, current_version, publish, read_table, read_version


# On-disk partitioning of published models. The enriched appearances are
# partitioned by season so that season-filtered reads skip whole folders.
PARTITIONING = {"int_player_appearances": ["season"]}


# Models whose schema may grow: columns a merge adds are kept after the contracted ones.
ADDITIVE_MODELS = {"int_player_appearances"}


def publish_model(df: DataFrame | Change, root: str, name: str, replace: Sequence[int | None] | None = None,
                  release: JointRelease | None = None) -> str:
    """Enforce the model's column contract, attach its descriptions and publish it atomically.

    A change, ``replace`` and ``release`` are as in :func:`matchday.sources.tables.publish`.
    """
    change, df = (df, df.rows) if isinstance(df, Change) else (None, df)
    contract = MODEL_CONTRACTS[name]
    names = {c for c, _ in contract}
    extra = [c for c in df.columns if c not in names] if name in ADDITIVE_MODELS else []
    checked = enforce_contract(name, df.drop(*extra), contract)
    if extra:
        checked = df.select(*checked.columns, *extra)
    return publish(Change(checked, change.replaced) if change else checked, root, name, DESCRIPTIONS.get(name), partition_by=PARTITIONING.get(name),
                   replace=replace, release=release)


def read_model(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read a published model with its contracted columns first, in order and with their types.

    The newest version is read, or the one at ``path``.

    Partition columns come back from folder names, so their declared type is restored. Columns that
    joined the contract after the table was written are NULL.
    """
    contract = MODEL_CONTRACTS[name]
    try:
        df = read_version(spark, path) if path else read_table(spark, root, name)
    except AnalysisException:
        if _has_data(spark, path or current_version(spark, root, name)):
            raise
        # A partitioned version of an empty table holds no data files to take a schema from.
        return spark.createDataFrame([], struct(contract))
    typed = {c: t for c, t in contract}
    cols = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) if c in PARTITIONING.get(name, []) or c not in df.columns
            else F.col(c) for c, t in contract]
    return df.select(*cols, *[c for c in df.columns if c not in typed])


def _has_data(spark: SparkSession, path: str | None) -> bool:
    return path is not None and any(not f.name.startswith(("_", ".")) for f in fs.list_dir(spark, path))


def publish_and_read(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish a model into ``root`` (a fresh workspace when None) and read the published table back."""
    root = root or new_workspace(spark, name)
    publish_model(df, root, name)
    return read_model(spark, root, name)
