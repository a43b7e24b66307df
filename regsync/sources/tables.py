"""Reading the registry source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regsync.session import path_exists
from regsync.sources.schemas import EXCHANGE_SCHEMAS, SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` (file or folder) or ``name``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, columns in declared order.

    The schema is given to the reader, so no footer is sampled for inference
    and only the columns a plan uses are decoded.
    """
    return spark.read.schema((SCHEMAS | EXCHANGE_SCHEMAS)[name]).parquet(table_path(spark, root, name))


class RegistryTables:
    """Lazily read source tables under one root folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
