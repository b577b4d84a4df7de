"""Rows of Spark and DuckDB results in one form, and their comparison."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is None:
        return None
    return v


def rows_of_spark(df):
    import datetime as dt

    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=None)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]):
    import datetime as dt

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql).fetchall()
    out = []
    for r in res:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime):
                if v.tzinfo is not None:
                    v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def assert_same_rows(actual, expected):
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == w, (x, y)
