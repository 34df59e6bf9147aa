"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

STAR_TABLES = [
    "transaction_facts",
    "product_catalog",
    "customer_profiles",
    "transaction_files",
    "product_files",
    "customer_json_files",
]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAR_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same(spark_df, base: str, sql: str, ordered: bool = False):
    """The Spark DataFrame holds the same rows (and names) as the DuckDB query."""
    cols, expected = duckdb_rows(base, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g = normalize([tuple(r) for r in got], ordered)
    e = normalize(expected, ordered)
    assert len(g) == len(e), (len(g), len(e))
    if g != e:
        diffs = [(a, b) for a, b in zip(g, e) if a != b][:5]
        raise AssertionError(f"{len(diffs)}+ differing rows, first: {diffs}")
