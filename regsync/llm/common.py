"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    Inside a higher-order function a plain expression is computed again for
    every element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def settled(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so that later steps do
    not compute it again and a lost executor costs nothing that is stored."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_by_share(rows: DataFrame, table: DataFrame, on: list[str], count: str, parts: int) -> DataFrame:
    """``rows`` joined with ``table``, which says in ``count`` how many rows have each key.

    Keys that hold at least one in ``parts`` of all rows are ``parts`` at most. They are sent
    to every task, and only rows with rarer keys are shuffled, so no key is a task's burden.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(table.where(F.col(count) * parts >= total))
    return rows.join(frequent, on).unionByName(
        rows.join(frequent, on, "left_anti").join(table.where(F.col(count) * parts < total), on))
