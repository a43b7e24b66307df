"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from regsync.sources.schemas import SOURCE_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def assert_same(spark_rows, duck_rows, label: str) -> None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a != b:
        only_spark = list((a - b).items())[:3]
        only_duck = list((b - a).items())[:3]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows; "
                             f"spark only {only_spark}; duckdb only {only_duck}")
