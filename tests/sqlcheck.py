"""Comparing a DataFrame with the same result stated in plain SQL, run by DuckDB over the raw tables."""

from collections import Counter
from decimal import Decimal
from functools import lru_cache

from plain_models import plain_tables

RAW = ["raw_players", "raw_clubs", "raw_competitions", "raw_games", "raw_appearances", "raw_transfers",
       "raw_player_valuations"]


_plain_tables = lru_cache(maxsize=3)(plain_tables)


def duck(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    for name, table in _plain_tables(base_dir).items():
        con.register(name, table)
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def multiset(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def assert_same_as_sql(df, con, sql, cols=None):
    cols = cols or df.columns
    got = multiset([r.asDict() for r in df.collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = multiset([dict(zip(names, r)) for r in res.fetchall()], cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
