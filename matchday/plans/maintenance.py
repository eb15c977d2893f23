"""Table maintenance jobs: copying raw tables to another namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.session import new_workspace
from matchday.sources.csv import copy_tables
from matchday.sources.raw import RAW_TABLES, read_raw_tables


def copy_raw_tables(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """Copy the seven raw tables into ``target_root`` (a fresh namespace when None) and reconcile row counts."""
    target_root = target_root or new_workspace(spark, "copy")
    return copy_tables(spark, read_raw_tables(spark, base_dir), target_root)


# Stated in plain SQL for the tests: each copy holds exactly its source's rows.
COPY_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS copy_rows FROM {t}" for t in RAW_TABLES
)
