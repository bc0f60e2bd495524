"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("purchases", "buyers", "purchase_units", "catalog", "merchants", "status_changes", "payments", "reviews")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    return ("v", v)


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def differences(spark_df, folder: str, sql: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Human-readable differences between the DataFrame and the statement; empty when equal."""
    cols, expected = duckdb_rows(folder, sql)
    actual_rows = spark_df.collect()
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    actual = [tuple(r) for r in actual_rows]
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    if len(actual) != len(expected):
        problems.append(f"{len(actual)} rows != {len(expected)} expected")
    for a, e in zip(actual, expected):
        if not all(_same(x, y) for x, y in zip(a, e)):
            problems.append(f"{a} != {e}")
            if len(problems) >= limit:
                break
    return problems
