"""Fast estimates and a reproducible sample for spot checks.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so
each task summarises its rows and only summaries are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.plans import feeds
from regsync.plans.clinical import normalised_course, visit_edss
from regsync.session import new_run_folder
from regsync.sources.tables import RegistryTables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
SAMPLE_SEED = 20170710
SAMPLE_FRACTION = 0.01
_HASH_SPACE = 1_000_000


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subjects per birth country (exact text; NULL is one group)."""
    phi = RegistryTables(spark, root).subject_phi
    return phi.groupBy("birthcountry").agg(
        F.approx_count_distinct("subjectid", DISTINCT_RSD).cast("double").alias("approx_subjects"))


def approx_edss_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile EDSS per disease course over scored visits."""
    t = RegistryTables(spark, root)
    visits = t.clinic_visits.select("visitid", "diseasecourse").distinct()
    scored = visits.join(visit_edss(t), "visitid", "inner")
    q = F.percentile_approx(F.col("edss").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    out = scored.groupBy(normalised_course("diseasecourse").alias("course")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return out.select("course", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_visit_subjects(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` subjects with the most visit rows.

    Counting per subject is a partial aggregation, so it is as cheap as a
    sketch and exact; the top ``k`` is a distributed take-ordered.
    """
    visits = RegistryTables(spark, root).clinic_visits
    counts = visits.groupBy("subjectid").agg(F.count(F.lit(1)).alias("n"))
    return (counts.orderBy(F.col("n").desc(), F.col("subjectid")).limit(k)
            .select("subjectid", F.col("n").cast("double").alias("approx_visits")))


def keep_in_sample(cols: list[str], seed: int, fraction: float):
    """A Bernoulli keep/drop decision per row from a seeded hash of its full text."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols])
    bucket = F.pmod(h, F.lit(_HASH_SPACE))
    return bucket < F.lit(int(round(fraction * _HASH_SPACE)))


def build_stratified_sample(feed: DataFrame, seed: int = SAMPLE_SEED,
                            fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Rows kept independently with probability ``fraction``, the same for the same seed.

    Each disease-course stratum is sampled at the same rate, so every course
    keeps about ``fraction`` of its rows.
    """
    return feed.where(keep_in_sample(feed.columns, seed, fraction))


def stratified_feed_sample(spark: SparkSession, root: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible one-percent sample of visit feed rows, written with its seed."""
    sample = build_stratified_sample(feeds.build_visits_feed(RegistryTables(spark, root)), seed)
    folder = new_run_folder(spark, "stratified_feed_sample")
    path = f"{folder}/seed={seed}"
    sample.write.parquet(path)
    return spark.read.parquet(path).select(*feeds.VISIT_COLUMNS)
