"""The seven raw football tables, as landed with lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.schemas import RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)


class RawSchemaError(ValueError):
    """A raw table lacks a declared column or holds it in another type."""


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table stored as ``<base_dir>/<name>.parquet`` by its own schema.

    A declared column that is missing or has another type raises; columns beyond the declared ones are kept.
    """
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name}")
    table = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    found = dict(table.dtypes)
    wrong = [f"{c} is {found.get(c, 'missing')}, not {t}" for c, t in RAW_SCHEMAS[name] if found.get(c) != t]
    if wrong:
        raise RawSchemaError(f"{name}: {'; '.join(wrong)}")
    return table


def read_raw_tables(spark: SparkSession, base_dir: str, names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Lazy scans of the raw tables; nothing is read until an action runs."""
    return {n: read_raw(spark, base_dir, n) for n in names}
