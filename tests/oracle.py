"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, sql, base_dir, columns=None):
    cols, expected = duck(sql, base_dir)
    got = rows_of(spark_df.select(*(columns or cols)))
    expected = [tuple(norm(x) for x in r) for r in expected]
    assert Counter(got) == Counter(expected), _diff(got, expected)


def _diff(got, expected):
    g, e = Counter(got), Counter(expected)
    extra = list((g - e).elements())[:5]
    missing = list((e - g).elements())[:5]
    return f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}"
