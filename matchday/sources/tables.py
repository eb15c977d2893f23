"""Atomic, versioned table publishing on plain Parquet.

No table format with transactions (Delta, Iceberg, Hudi) is assumed. Each
publish writes a new version folder ``<root>/<name>/version=<number>``; Spark's
output committer writes ``_SUCCESS`` only after every task has committed, so a
version becomes visible to readers in one step, and a stopped or failed write
stays invisible. Readers always take the newest committed version, so a table
can be replaced while it is being read (which a plain Parquet overwrite
forbids) and a rerun never sees half-written data.

Two things go beyond whole single tables. A version may replace some partitions
only, or hold just the rows that a merge adds and the keys of the rows that it
replaces: it lists the folders of earlier versions that stay part of it, and
readers leave the replaced rows out. And versions of several tables can be held back until one marker
file makes all of them current at once (:class:`JointRelease`).
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.operators.incremental import BROADCAST_KEYS, Change, without_keys
from matchday.session import session_settings
from matchday.sources import fs

# A task that writes partitions keeps a file open for each of up to so many, instead of sorting its rows first.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "40"}

# A table that consists of more changes than this is written as a whole again.
CHANGES_KEPT = 30

_VERSION = re.compile(r"^version=(\d{10})(?:-(\w+))?$")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Version folders written by this process; only these are ever removed.
_WRITTEN_HERE: set[str] = set()


class TableNotFound(LookupError):
    pass


class JointRelease:
    """Versions of several tables under one root that become current together.

    Versions published with ``release=`` stay invisible to readers until
    :meth:`switch` creates one marker file. A job that fails before leaves every
    table as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.name = spark, root, uuid.uuid4().hex[:12]
        self.published: dict[str, int] = {}

    def switch(self) -> None:
        """Make all versions of this release current, and remove superseded ones as :func:`publish` does."""
        fs.write_text(self.spark, _marker(self.root, self.name), "")
        for table, keep_versions in self.published.items():
            _remove_superseded(self.spark, self.root, table, keep_versions)


def _marker(root: str, release: str) -> str:
    return f"{root}/_releases/{release}"


@dataclass(frozen=True)
class _Version:
    number: int
    path: str
    current: bool


def version_folder(root: str, name: str, number: int, release: str | None = None) -> str:
    return f"{root}/{name}/version={number:010d}{f'-{release}' if release else ''}"


def _versions(spark: SparkSession, root: str, name: str) -> list[_Version]:
    """All versions in order, and whether readers may see them."""
    out = []
    for info in fs.list_dir(spark, f"{root}/{name}"):
        m = _VERSION.match(info.name)
        if info.is_dir and m:
            path = f"{root}/{name}/{info.name}"
            done = fs.exists(spark, f"{path}/_SUCCESS") and (not m.group(2) or fs.exists(spark, _marker(root, m.group(2))))
            out.append(_Version(int(m.group(1)), path, done))
    return sorted(out, key=lambda v: (v.number, v.path))


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of a table, or None."""
    committed = [v.path for v in _versions(spark, root, name) if v.current]
    return committed[-1] if committed else None


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_version(spark, root, name) is not None


def _inherited(spark: SparkSession, path: str) -> dict | None:
    """What a version takes over from earlier ones, or None: its schema, their folders, and how many keys each change among them replaced."""
    listed = f"{path}/_inherited"
    return {"replaced": {}} | json.loads(fs.read_text(spark, listed)) if fs.exists(spark, listed) else None


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """The partition folders that make up a version, as ``version=.../column=value``."""
    table, own = path.rsplit("/", 1)
    found = []
    for folder in [own, *(_inherited(spark, path) or {"folders": []})["folders"]]:
        found += [folder] if "/" in folder else [f"{folder}/{f.name}" for f in fs.list_dir(spark, f"{table}/{folder}") if f.is_dir and "=" in f.name]
    return found


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """Read one version by its path, as :func:`publish` returns it."""
    inherited = _inherited(spark, path)
    if inherited is None:
        return spark.read.parquet(path)
    table, own = path.rsplit("/", 1)
    schema = T.StructType.fromJson(inherited["schema"])
    folders = [f"{table}/{f}" for f in [own, *inherited["folders"]]]
    with_version = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    rows = spark.read.schema(with_version).option("basePath", table).parquet(*folders)
    if inherited["replaced"]:
        # A change replaces rows of earlier versions only.
        keys = spark.read.parquet(*(f"{table}/{v}/_replaced" for v in inherited["replaced"]))
        rows = without_keys(rows, F.broadcast(keys), F.substring("version", 1, 10).cast("int") < F.col("_changed_in"))
    return rows.select(*schema.names)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a published table."""
    path = current_version(spark, root, name)
    if path is None:
        raise TableNotFound(f"no committed version of {name} under {root}")
    return read_version(spark, path)


def with_descriptions(df: DataFrame, descriptions: Mapping[str, str] | None) -> DataFrame:
    """Attach column descriptions as field metadata (``comment``), kept in the Parquet schema."""
    if not descriptions:
        return df
    cols = []
    for c in df.columns:
        if c in descriptions:
            cols.append(F.col(c).alias(c, metadata={"comment": descriptions[c]}))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def _publish_keys(change: Change, target: str, number: int) -> int:
    """Store the keys that a change replaces beside its rows; returns how many there are."""
    change.replaced.withColumn("_changed_in", F.lit(number)).write.parquet(f"{target}/_replaced")
    return change.replaced.sparkSession.read.parquet(f"{target}/_replaced").count()


def publish(
    df: DataFrame | Change,
    root: str,
    name: str,
    descriptions: Mapping[str, str] | None = None,
    partition_by: list[str] | None = None,
    keep_versions: int = 2,
    replace: Sequence[int | None] | None = None,
    release: JointRelease | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and make it current atomically.

    Returns the version path. Readers switch to the new version only once it
    is fully committed and, with ``release``, once that is switched on.

    With ``replace``, ``df`` holds only the partitions with these values of the
    (single, whole-number) partition column. All others stay as stored: the new
    version refers to their folders. Columns new in ``df`` are NULL there.

    A :class:`Change` is stored as such: only its rows and keys are written, and all
    other rows stay where they are. Once more than :data:`CHANGES_KEPT` changes or
    :data:`BROADCAST_KEYS` replaced keys have come together, the whole table is written.

    Superseded versions are removed only if this process wrote them and no
    newer one refers to them, keeping the newest ``keep_versions``; folders left
    by other runs are never touched.
    """
    change, df = (df, df.rows) if isinstance(df, Change) else (None, df)
    spark = df.sparkSession
    existing = _versions(spark, root, name)
    number = existing[-1].number + 1 if existing else 1
    target = version_folder(root, name, number, release.name if release else None)
    committed = [v.path for v in existing if v.current]
    kept, replaced_keys = None, {}
    if committed and (change or replace is not None):
        before = _inherited(spark, committed[-1]) or {"folders": [], "replaced": {}}
        replaced_keys = before["replaced"]
    if change and committed:
        replaced_keys = replaced_keys | {target.rsplit("/", 1)[1]: _publish_keys(change, target, number)}
        if len(replaced_keys) <= CHANGES_KEPT and sum(replaced_keys.values()) <= BROADCAST_KEYS:
            kept = [committed[-1].rsplit("/", 1)[1], *before["folders"]]
        else:
            df = change.applied_to(read_version(spark, committed[-1]))
    described = with_descriptions(df, descriptions)
    if replace is not None and committed:
        replaced = {f"{partition_by[0]}={_NULL_PARTITION if v is None else v}" for v in replace}
        kept = [f for f in partition_folders(spark, committed[-1]) if f.rsplit("/", 1)[1] not in replaced]
    if kept is not None:
        fs.write_text(spark, f"{target}/_inherited", json.dumps({"schema": described.schema.jsonValue(), "folders": kept, "replaced": replaced_keys}))
    writer = described.write.mode("append" if change or replace is not None else "errorifexists").partitionBy(*(partition_by or []))
    # Hashed keys make up much of a model's rows; zstd halves them, Spark's default codec leaves them as they are.
    writer = writer.option("compression", "zstd")
    with session_settings(spark, OPEN_FILES if partition_by else {}):
        writer.parquet(target)
    _WRITTEN_HERE.add(target)
    if release is None:
        _remove_superseded(spark, root, name, keep_versions)
    else:
        release.published[name] = keep_versions
    return target


def _remove_superseded(spark: SparkSession, root: str, name: str, keep_versions: int) -> None:
    committed = [v.path for v in _versions(spark, root, name) if v.current]
    newest = committed[-keep_versions:]
    inherited = [i for path in newest if (i := _inherited(spark, path))]
    in_use = {f"{root}/{name}/{f.split('/', 1)[0]}" for i in inherited for f in [*i["folders"], *i["replaced"]]}
    for path in committed[:-keep_versions]:
        if path in _WRITTEN_HERE and path not in in_use:
            fs.delete_own(spark, path)
            _WRITTEN_HERE.discard(path)
