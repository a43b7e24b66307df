"""Interval joins by binning, so no group's rows are paired all against all.

Spark has no native range join. Intervals are cut into fixed-width bins
(years by default); two rows can only meet where they share a bin, so the
join is an equi-join on (group, bin) followed by the exact interval test.
Each matching pair is kept in exactly one bin, so no duplicate pairs arise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bins(start: Column, end: Column) -> Column:
    return F.sequence(F.year(start), F.year(end))


def points_in_intervals(points: DataFrame, intervals: DataFrame, group: str, point: str,
                        start: str, end: str) -> DataFrame:
    """Pairs of a point row and an interval row of the same group with start <= point <= end."""
    iv = intervals.withColumn("__bin", F.explode(_bins(F.col(start), F.col(end))))
    pt = points.withColumn("__bin", F.year(F.col(point)))
    joined = pt.join(iv, [group, "__bin"], "inner")
    return joined.where((F.col(start) <= F.col(point)) & (F.col(point) <= F.col(end))).drop("__bin")


def overlapping_pairs(intervals: DataFrame, group: str, ident: str, start: str,
                      end: str) -> DataFrame:
    """Pairs a < b (by ``ident``) of intervals in one group that share at least one day.

    Returns ``group``, ``<ident>_a``, ``<ident>_b``, ``overlap_start`` and
    ``overlap_end``. A pair is kept in the bin where its overlap starts.
    """
    base = intervals.select(group, ident, start, end).withColumn(
        "__bin", F.explode(_bins(F.col(start), F.col(end))))
    a = base.select(group, "__bin", F.col(ident).alias("__ida"), F.col(start).alias("__sa"),
                    F.col(end).alias("__ea"))
    b = base.select(group, "__bin", F.col(ident).alias("__idb"), F.col(start).alias("__sb"),
                    F.col(end).alias("__eb"))
    joined = a.join(b, [group, "__bin"], "inner").where(F.col("__ida") < F.col("__idb"))
    ov_start = F.greatest("__sa", "__sb")
    ov_end = F.least("__ea", "__eb")
    kept = joined.where((ov_start <= ov_end) & (F.year(ov_start) == F.col("__bin")))
    return kept.select(group, F.col("__ida").alias(f"{ident}_a"), F.col("__idb").alias(f"{ident}_b"),
                       ov_start.alias("overlap_start"), ov_end.alias("overlap_end"))
