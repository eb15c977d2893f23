"""Date arithmetic used by the models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_diff(start: str | Column, end: str | Column) -> Column:
    """Number of calendar-year boundaries between two dates: year(end) - year(start).

    This is deliberately not whole years of age: 2000-12-31 to 2001-01-01 is 1.
    """
    return (F.year(_c(end)) - F.year(_c(start))).cast("int")


def age_as_of(date_of_birth: str | Column, as_of: _dt.date | str | None = None) -> Column:
    """Age in calendar years on a fixed day (today when ``as_of`` is None)."""
    day = F.current_date() if as_of is None else F.lit(_dt.date.fromisoformat(str(as_of)))
    return year_diff(date_of_birth, day)


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    c = _c(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def season_label(d: str | Column) -> Column:
    """Football season of a date, 'Y/Y+1': June to December start season Y, January to May belong to Y-1; NULL stays NULL."""
    y = F.year(F.add_months(_c(d), -5))
    return F.concat(y.cast("string"), F.lit("/"), (y + 1).cast("string"))
