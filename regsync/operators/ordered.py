"""Ordered operations within groups that stay parallel when one group is huge.

A window partitioned by subject sends all of a subject's rows to one task;
a calibration subject with a tenth of all visits would then be one tenth of
the job in a single task. These operators split each group further by a
bucket that is monotone in the ordering (for example the month of a date),
do the ordered work inside (group, bucket) partitions, and stitch buckets
together with per-bucket aggregates, whose windows hold one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_bucket(date_col: Column | str) -> Column:
    """Months since year 0 of a date: a bucket monotone in the date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(d) * 12 + F.month(d)


def sequence_in_groups(df: DataFrame, group: str, order: list[str], bucket: Column,
                       seq_name: str = "seq", previous: list[str] | None = None) -> DataFrame:
    """Number rows 1..n within ``group`` in ``order`` and fetch previous-row values.

    ``bucket`` must not decrease along ``order`` within a group. For each name
    in ``previous`` a column ``prev_<name>`` holds that column of the row
    before in the group (NULL for the first row). ``order`` must be a total
    order within a group for the numbering to be deterministic.
    """
    previous = previous or []
    b = "__bucket"
    data = df.withColumn(b, bucket)
    local_w = Window.partitionBy(group, b).orderBy(*order)
    data = data.withColumn("__local", F.row_number().over(local_w))
    for p in previous:
        data = data.withColumn(f"__lag_{p}", F.lag(p).over(local_w))

    last_of_bucket = F.max(F.struct(*[F.col(c) for c in order], *[F.col(p).alias(f"__v_{p}") for p in previous]))
    buckets = data.groupBy(group, b).agg(F.count(F.lit(1)).alias("__n"), last_of_bucket.alias("__last"))
    bucket_w = Window.partitionBy(group).orderBy(b)
    buckets = (buckets
               .withColumn("__offset", F.coalesce(F.sum("__n").over(
                   bucket_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("__prev_last", F.lag("__last").over(bucket_w))
               .drop("__n", "__last"))
    out = data.join(buckets, [group, b], "inner")
    out = out.withColumn(seq_name, (F.col("__offset") + F.col("__local")).cast("int"))
    for p in previous:
        out = out.withColumn(
            f"prev_{p}",
            F.when(F.col("__local") == 1, F.col(f"__prev_last.__v_{p}")).otherwise(F.col(f"__lag_{p}")))
    drop = [b, "__local", "__offset", "__prev_last"] + [f"__lag_{p}" for p in previous]
    return out.drop(*drop)


def running_max_in_groups(df: DataFrame, group: str, order: list[str], bucket: Column,
                          value: Column, name: str) -> DataFrame:
    """For every row, the greatest ``value`` over the rows before it or at it in ``order``.

    NULL values are skipped. Used for as-of lookups: with ``value`` a struct
    led by an event date, the running maximum is the latest event so far.
    """
    b = "__bucket"
    data = df.withColumn(b, bucket).withColumn("__value", value)
    local_w = (Window.partitionBy(group, b).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    data = data.withColumn("__local_max", F.max("__value").over(local_w))
    buckets = data.groupBy(group, b).agg(F.max("__value").alias("__bucket_max"))
    bucket_w = Window.partitionBy(group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__carry", F.max("__bucket_max").over(bucket_w)).drop("__bucket_max")
    out = data.join(buckets, [group, b], "inner")
    return (out.withColumn(name, F.greatest(F.col("__local_max"), F.col("__carry")))
            .drop(b, "__value", "__local_max", "__carry"))
