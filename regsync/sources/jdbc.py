"""Reading registry tables from the source database in parallel id ranges.

The id range is found with one small bounds query, then Spark reads
``num_partitions`` stripes of it concurrently (``spark.read.jdbc`` with a
partition column), so a large table is not pulled through one connection.
The table's declared schema is applied to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.sources.schemas import SCHEMAS


def read_table_jdbc(spark: SparkSession, url: str, table: str, id_column: str,
                    num_partitions: int = 8, properties: dict | None = None,
                    schema_name: str | None = None) -> DataFrame:
    """Read ``table`` (declared in :data:`SCHEMAS` as ``schema_name`` or ``table``) in id ranges."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds",
        properties=props).collect()[0]
    declared = SCHEMAS[schema_name or table]
    if bounds[0] is None:
        return spark.createDataFrame([], declared)
    raw = spark.read.jdbc(url, table, column=id_column, lowerBound=int(bounds[0]),
                          upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                          properties=props)
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select([F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                       for f in declared.fields])
