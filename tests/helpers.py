"""Comparing DataFrames with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from spark_validity.plans.sql import result_sql

TABLES = ["tariff_export", "account_snapshots", "meter_periods"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(table_dir: str, sql_name: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(table_dir, t + '.parquet')}')")
    sql = result_sql(sql_name)
    return Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected;"
            f" missing {missing}; unexpected {extra}"
        )
