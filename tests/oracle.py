"""Helpers that compare a Spark result with the same report computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ratings", "movies", "friends", "weather", "purchases", "book_lines", "hero_links", "hero_names"]


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is not None, str(type(x)), x) if not isinstance(x, tuple) else (True, "t", str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, base_dir: str, ordered: bool = False, rel: float = 1e-9) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
