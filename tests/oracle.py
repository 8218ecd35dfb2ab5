"""Compare a Spark result with a SQL statement run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

LAKE_TABLES = ("rental", "inventory", "film", "film_category", "category", "actor", "film_actor", "topic_messages")


def duck(folder: str, tables=LAKE_TABLES):
    con = duckdb.connect()
    for t in tables:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def same_multiset(left, right, digits=6):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    if a == b:
        return True, ""
    extra = list((a - b).elements())[:5]
    missing = list((b - a).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only in spark: {extra}; only in sql: {missing}"


def assert_matches(df, folder, sql, digits=6):
    cols = df.columns
    left = rows_of_spark(df, cols)
    right = rows_of_sql(duck(folder), sql, cols)
    ok, msg = same_multiset(left, right, digits)
    assert ok, msg
