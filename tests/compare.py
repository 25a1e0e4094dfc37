"""Test tables, and multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def tables(name: str) -> str:
    """One of the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; only spark {only_a}; only sql {only_b}"


def same(spark_rows, sql_rows) -> bool:
    return rows_of(spark_rows) == rows_of(sql_rows)
