"""Published tables under names in Spark's catalog, with their descriptions.

With a metastore, all its users find the tables by name; without one, names last as long as the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.operators.quality import union_all


class TableChanged(ValueError):
    """A new version lacks a column of the named table, or holds it in another type."""


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")


def name_table(spark: SparkSession, schema: str, name: str, path: str, columns: T.StructType, description: str) -> None:
    """Let ``schema.name`` stand for the Parquet files at ``path``, which no longer change.

    Column descriptions are the ``comment`` metadata of ``columns``. A name in use moves to the new
    files in one step, so that readers find the old or the new rows and never none. New columns join at the
    end; other changes of columns raise :class:`TableChanged` and leave the name where it was.
    """
    full = f"`{schema}`.`{name}`"
    if not spark.catalog.tableExists(f"{schema}.{name}"):
        spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet", schema=columns, description=description)
        return
    stored = [(c.name, c.dataType) for c in spark.catalog.listColumns(f"{schema}.{name}")]
    wanted = [(f.name, f.dataType.simpleString()) for f in columns.fields]
    if wanted[:len(stored)] != stored:
        raise TableChanged(f"{schema}.{name} has the columns {stored}, the new version {wanted}")
    added = ", ".join(f"`{f.name}` {f.dataType.simpleString()} COMMENT {_quoted(f.metadata.get('comment', ''))}" for f in columns.fields[len(stored):])
    if added:
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({added})")
    spark.sql(f"ALTER TABLE {full} SET LOCATION {_quoted(path)}")
    spark.catalog.refreshTable(f"{schema}.{name}")


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def describe_schema(spark: SparkSession, schema: str, tables: tuple[str, ...]) -> DataFrame:
    """One row per column of the named tables: its place, type and description, and the table's rows and description."""
    columns = "table_name string, position int, column_name string, data_type string, table_description string, column_description string"
    rows = []
    for name in tables:
        description = spark.catalog.getTable(f"{schema}.{name}").description
        rows += [(name, i, c.name, c.dataType, description, c.description)
                 for i, c in enumerate(spark.catalog.listColumns(f"{schema}.{name}"), 1)]
    counts = union_all([spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                        for name in tables])
    return spark.createDataFrame(rows, columns).join(F.broadcast(counts), "table_name").select(
        "table_name", "position", "column_name", "data_type", "row_count", "table_description", "column_description")
