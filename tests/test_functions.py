"""Scalar functions against plain-Python brute force over many generated cases, in one Spark job."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from matchday.functions import date_key, round_ratio_half_away, season_label, year_diff


def _expected_round(n, d, scale):
    if n is None or d is None or d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return q


def test_exact_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    cases = [(rng.randint(-10**6, 10**6), rng.choice([0, 1, 2, 3, 7, 40, 90, 200, 10**6 + 1, -4])) for _ in range(400)]
    cases += [(1, 2), (5, 2), (-5, 2), (9, 20), (45, 100), (2499999, 1000000), (None, 3), (3, None)]
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    rows = df.select("n", "d", round_ratio_half_away("n", "d", 0).alias("r0"),
                     round_ratio_half_away("n", "d", 1).alias("r1")).collect()
    for r in rows:
        assert r.r0 == _expected_round(r.n, r.d, 0), r
        assert r.r1 == _expected_round(r.n, r.d, 1), r


def test_calendar_functions_match_python(spark):
    rng = random.Random(11)
    start = dt.date(1990, 1, 1)
    days = [start + dt.timedelta(days=rng.randint(0, 15000)) for _ in range(300)] + [dt.date(2000, 12, 31), None]
    births = [dt.date(1970, 1, 1) + dt.timedelta(days=rng.randint(0, 12000)) for _ in days]
    df = spark.createDataFrame(list(zip(days, births)), "d date, b date")
    for r in df.select("d", "b", season_label("d").alias("s"), date_key("d").alias("k"),
                       year_diff("b", "d").alias("age")).collect():
        if r.d is None:
            assert r.k is None and r.age is None
            continue
        y = r.d.year if r.d.month >= 6 else r.d.year - 1
        assert r.s == f"{y}/{y + 1}"
        assert r.k == int(r.d.strftime("%Y%m%d"))
        assert r.age == r.d.year - r.b.year
    assert df.select(year_diff(F.lit(dt.date(2000, 12, 31)), F.lit(dt.date(2001, 1, 1)))).first()[0] == 1
