"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from pulsebook.schema import OUTSIDE_TABLES, TABLE_NAMES

ALL_TABLES = (*TABLE_NAMES, *OUTSIDE_TABLES)


def norm(v):
    """One value in a form both engines agree on: numbers as rounded floats, lists as tuples."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def tally(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def rows_of(df) -> Counter:
    return tally(df.collect())


def duck_connect(base: str, tables=ALL_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def duck_rows(base: str, sql: str, tables=ALL_TABLES) -> Counter:
    con = duck_connect(base, tables)
    return tally(con.execute(sql).fetchall())


def assert_same(spark_rows: Counter, duck: Counter, label: str = ""):
    if spark_rows != duck:
        only_s = list((spark_rows - duck).items())[:5]
        only_d = list((duck - spark_rows).items())[:5]
        raise AssertionError(f"{label}: {sum(spark_rows.values())} vs {sum(duck.values())} rows; "
                             f"only spark {only_s}; only sql {only_d}")
