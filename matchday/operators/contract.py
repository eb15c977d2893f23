"""Column contracts: compare a DataFrame's columns with a declared contract by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.schemas import Columns

VIOLATION_SCHEMA = "table_name string, column_name string, problem string, expected_type string, actual_type string"


class ContractViolation(ValueError):
    """Raised instead of writing a table whose columns break its contract."""

    def __init__(self, table: str, violations: list[tuple]):
        self.table = table
        self.violations = violations
        detail = "; ".join(f"{c}: {p} (expected {e}, got {a})" for _, c, p, e, a in violations)
        super().__init__(f"{table} breaks its contract: {detail}")


def contract_violations(table: str, schema_fields: list[tuple[str, str]], contract: Columns) -> list[tuple]:
    """Missing, extra and mistyped columns, matched by exact name; order is ignored.

    Returns tuples (table_name, column_name, problem, expected_type, actual_type).
    """
    actual = dict(schema_fields)
    expected = dict(contract)
    out = []
    for name, typ in contract:
        if name not in actual:
            out.append((table, name, "missing", typ, None))
        elif actual[name] != typ:
            out.append((table, name, "type", typ, actual[name]))
    for name, typ in schema_fields:
        if name not in expected:
            out.append((table, name, "extra", None, typ))
    return out


def schema_fields(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def check_contract(spark: SparkSession, table: str, df: DataFrame, contract: Columns) -> DataFrame:
    """Contract violations of ``df`` as a DataFrame; empty when the table meets its contract.

    Only the schema is inspected, so no data is read.
    """
    rows = contract_violations(table, schema_fields(df), contract)
    return spark.createDataFrame(rows, VIOLATION_SCHEMA)


def enforce_contract(table: str, df: DataFrame, contract: Columns) -> DataFrame:
    """``df`` with columns in contract order, or :class:`ContractViolation` before anything is written.

    Values are never cast or truncated to fit.
    """
    violations = contract_violations(table, schema_fields(df), contract)
    if violations:
        raise ContractViolation(table, violations)
    return df.select(*[F.col(n) for n, _ in contract])
