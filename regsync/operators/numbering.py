"""Gap-free numbering of rows in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark and stored in the shared
folder with their partition and position (so that the order is fixed even if an
executor is lost), rows are counted per partition, and each row's number is its
partition's offset plus its position in the partition. Only one count per
partition reaches the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regsync.operators.storage import write_rows
from regsync.session import checkpoint_dir

_PID = "__pid"
_MID = "__mid"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dense_index(df: DataFrame, order: list[Column | str], name: str = "txn_index",
                start: int = 1, partitions: list[int] | None = None, counted: Observation | None = None) -> DataFrame:
    """Add ``name``: the row's position, from ``start``, in the total order ``order``.

    Rows equal in every ordering column get consecutive numbers in an
    unspecified order among themselves. ``partitions`` may hold the number of
    partitions to sort in; by default it is the session's. ``counted`` gets the number of ``rows``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/numbered/{uuid.uuid4().hex}"
    ordered = df.repartitionByRange(*partitions, *order).sortWithinPartitions(*order) if partitions else df.sort(*order)
    placed = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    write_rows(placed.observe(counted, F.count(F.lit(1)).alias("rows")) if counted else placed, path)
    tagged = spark.read.parquet(path)
    counts = sorted((r[0], r[1]) for r in tagged.groupBy(_PID).count().collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    schema = StructType([StructField(_PID, LongType()), StructField("__offset", LongType())])
    offset_df = spark.createDataFrame([(int(p), int(o)) for p, o in offsets], schema)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = (tagged.withColumn(_PID, F.col(_PID).cast("long"))
                .join(F.broadcast(offset_df), on=_PID, how="inner")
                .withColumn(name, (F.col("__offset") + local).cast("long"))
                .drop(_PID, _MID, "__offset"))
    return numbered
