"""Relational building blocks shared by the feeds and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task; beyond it a shuffle join is used.
BROADCAST_MAX_ROWS = 100_000


def role_rows(table: DataFrame, role_col: str, role: str, collation: str | None = None) -> DataFrame:
    """Rows of ``table`` playing one role, matched exactly or under a collation.

    ``collation='UTF8_LCASE_RTRIM'`` ignores case and trailing spaces.
    """
    col = F.col(role_col)
    if collation:
        col = F.collate(col, collation)
    return table.where(col == F.lit(role))


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when its row count is within ``max_rows``.

    The count is a scan of the dimension alone; beyond the bound the plain
    DataFrame is returned and Spark plans a shuffle join (or AQE converts it
    at run time when the shuffled side proves small).
    """
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def partitions_for(table: DataFrame, rows_in_a_task: int) -> list[int]:
    """The number of partitions for joins of ``table``, or nothing where the session's own number will do."""
    needed = -(-table.count() // rows_in_a_task)
    return [needed] if needed > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def dimension_lookup(df: DataFrame, dim: DataFrame, key: str,
                     max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join a dimension on ``key``; unknown keys survive with NULL attributes."""
    return df.join(bounded_broadcast(dim, max_rows), on=key, how="left")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the key columns of ``left`` are kept."""
    r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
