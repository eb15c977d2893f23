"""Defaults and exact decimal rounding."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_default(c: str | Column, value: Any) -> Column:
    """The column, or ``value`` where it is NULL."""
    return F.coalesce(_c(c), F.lit(value))


def round_ratio_half_away(numerator: str | Column, denominator: str | Column, scale: int, precision: int = 10) -> Column:
    """numerator / denominator rounded to ``scale`` decimals, halves away from zero, exactly.

    Works on integral inputs with integer arithmetic only, so no intermediate
    rounding can turn 2.4999995 into 3. NULL when either input is NULL or the
    denominator is 0. Returns ``decimal(precision, scale)``.
    """
    n = _c(numerator).cast("decimal(38,0)") * F.lit(10**scale).cast("decimal(38,0)")
    d = _c(denominator).cast("decimal(38,0)")
    m = F.abs(n) * 2 + F.abs(d)
    two_d = F.abs(d) * 2
    q = ((m - F.pmod(m, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = (signed.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)"))
    return F.when(d != 0, out.cast(f"decimal({precision},{scale})"))
