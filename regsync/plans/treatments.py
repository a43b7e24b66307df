"""Treatment episode repair and analytics.

Episodes are first reduced to one row per treatment id (repeated rows are
copies), their partial dates repaired, and then turned into date intervals:
from the repaired start to the repaired end, or to the end of follow-up when
the episode is ongoing. Interval questions (overlaps, relapses during an
episode) use binned range joins; ordered questions (switches) use bucketed
sequencing, so no subject's episodes are paired all against all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsync.functions.dates import (END_OF_FOLLOW_UP, is_valid_repaired_date, leading_iso_date,
                                     partial_date_end, partial_date_start, relapse_date)
from regsync.operators.ordered import month_bucket, running_max_in_groups, sequence_in_groups
from regsync.operators.ranges import overlapping_pairs, points_in_intervals
from regsync.operators.relational import bounded_broadcast
from regsync.plans import feeds
from regsync.session import new_run_folder
from regsync.sources.tables import RegistryTables


def distinct_episodes(t: RegistryTables) -> DataFrame:
    """One row per treatment id (rows sharing an id are copies)."""
    return t.treatment_episodes.select(
        "treatmentid", "subjectid", "treatmenttypeid", "startdate", "enddate").distinct()


def repaired_episodes(t: RegistryTables, leap_aware: bool = False) -> DataFrame:
    return distinct_episodes(t).withColumn("start_repaired", partial_date_start("startdate")).withColumn(
        "end_repaired", partial_date_end("enddate", leap_aware))


def treatment_intervals(t: RegistryTables) -> DataFrame:
    """Episodes with a usable interval: subjectid, treatmentid, treatmenttypeid, start, end.

    The start is the repaired start's first ten characters as a real date;
    the end likewise, or the end of follow-up when the end is NULL or blank.
    Episodes without a real start, with an unreal end, or ending before they
    start are left out.
    """
    rep = repaired_episodes(t)
    open_end = F.col("end_repaired").isNull() | (F.trim(F.col("end_repaired")) == "")
    start = leading_iso_date("start_repaired")
    end = F.when(open_end, F.lit(END_OF_FOLLOW_UP).cast("date")).otherwise(
        leading_iso_date("end_repaired"))
    iv = rep.select("subjectid", "treatmentid", "treatmenttypeid", start.alias("start"),
                    end.alias("end"))
    return iv.where(F.col("start").isNotNull() & F.col("end").isNotNull()
                    & (F.col("end") >= F.col("start")))


def treatment_date_repair(spark: SparkSession, root: str) -> DataFrame:
    """Treatment start and end dates with month/year widened to the month's first or last day."""
    rep = repaired_episodes(RegistryTables(spark, root))
    return rep.select("treatmentid", "startdate", "enddate", "start_repaired", "end_repaired")


def leap_aware_end_dates(spark: SparkSession, root: str) -> DataFrame:
    """Repaired end dates with February ending on the 29th in leap years."""
    rep = repaired_episodes(RegistryTables(spark, root), leap_aware=True)
    return rep.select("treatmentid", "enddate", "end_repaired")


def build_invalid_treatment_dates(t: RegistryTables) -> DataFrame:
    rep = repaired_episodes(t)
    start_ok = is_valid_repaired_date("start_repaired")
    end_ok = is_valid_repaired_date("end_repaired")
    both_dates = (start_ok & end_ok & (F.trim("start_repaired") != "") & (F.trim("end_repaired") != ""))
    end_before = both_dates & (leading_iso_date("end_repaired") < leading_iso_date("start_repaired"))
    problems = F.array(
        F.when(~start_ok, F.lit("bad_start")), F.when(~end_ok, F.lit("bad_end")),
        F.when(end_before, F.lit("end_before_start")))
    flagged = rep.select("treatmentid", "startdate", "enddate",
                         F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    return flagged


def quarantine_treatment_dates(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the episodes with invalid dates, one row per problem, to ``folder``/quarantine
    and all others to ``folder``/clean; returns the quarantined rows."""
    t = RegistryTables(spark, root)
    build_invalid_treatment_dates(t).write.parquet(f"{folder}/quarantine")
    bad = spark.read.parquet(f"{folder}/quarantine")
    repaired_episodes(t).join(bad, "treatmentid", "left_anti").write.parquet(f"{folder}/clean")
    return bad


def invalid_treatment_dates(spark: SparkSession, root: str) -> DataFrame:
    """Episodes whose repaired dates are not real dates or end before they start, per problem.

    They and the remaining clean episodes are written to a new folder.
    """
    return quarantine_treatment_dates(spark, root, new_run_folder(spark, "treatment_quarantine"))


def build_adherence_gaps(t: RegistryTables, longer_than: int = 90) -> DataFrame:
    """Runs of more than ``longer_than`` days between episodes of one subject and treatment type."""
    order, month = ["start", "end", "treatmentid"], month_bucket("start")
    episodes = (treatment_intervals(t).where(F.col("treatmenttypeid").isNotNull())
                .withColumn("course", F.struct("subjectid", "treatmenttypeid")))
    covered = running_max_in_groups(episodes, "course", order, month, F.col("end"), "covered")
    follows = sequence_in_groups(covered, "course", order, month, previous=["covered"])
    gaps = follows.select("subjectid", "treatmenttypeid", F.date_add("prev_covered", 1).alias("gap_start"),
                          F.date_sub("start", 1).alias("gap_end"))
    days = F.datediff("gap_end", "gap_start") + 1
    return gaps.withColumn("gap_days", days).where(F.col("gap_days") > longer_than)


def treatment_adherence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than 90 days between a subject's episodes of the same treatment type."""
    return build_adherence_gaps(RegistryTables(spark, root))


def build_treatment_exposure(t: RegistryTables) -> DataFrame:
    iv = treatment_intervals(t)
    per = iv.groupBy("subjectid", "treatmenttypeid").agg(
        F.count(F.lit(1)).cast("long").alias("episodes"),
        F.sum(F.datediff("end", "start") + 1).cast("long").alias("exposure_days"))
    types = bounded_broadcast(t.treatment_types.select("treatmenttypeid", "treatmenttype"))
    return per.join(types, "treatmenttypeid", "left").select(
        "subjectid", "treatmenttypeid", "treatmenttype", "episodes", "exposure_days")


def treatment_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's days on each treatment type, ongoing episodes counted to end of 2024."""
    return build_treatment_exposure(RegistryTables(spark, root))


def build_relapse_free_survival(t: RegistryTables) -> DataFrame:
    """Kaplan-Meier curves per treatment class: days from an episode's start to the next relapse.

    An episode without a relapse up to its end is censored there. Counts per class and number
    of days are taken first, so the ordered sums run over days and not over episodes.
    """
    episodes = treatment_intervals(t)
    dates = t.relapses.select("subjectid", relapse_date("attackyr", "attackmo", "attackdy").alias("relapse")).where(
        F.col("relapse").isNotNull()).distinct()
    first = (points_in_intervals(dates, episodes, "subjectid", "relapse", "start", "end").where(F.col("relapse") > F.col("start"))
             .groupBy("treatmentid").agg(F.min("relapse").alias("relapse")))
    classes = bounded_broadcast(t.treatment_types.select("treatmenttypeid", F.trim("class").alias("class")))
    followed = (episodes.join(first, "treatmentid", "left").join(classes, "treatmenttypeid", "left")
                .select("class", F.datediff(F.coalesce("relapse", "end"), "start").alias("days"), F.col("relapse").isNotNull().alias("event")))
    per_day = followed.groupBy("class", "days").agg(F.count("*").alias("episodes"), F.count_if("event").alias("events"))
    in_class = Window.partitionBy("class")
    at_risk = per_day.withColumn("at_risk", F.sum("episodes").over(in_class.orderBy(F.desc("days")))).where("events > 0")
    curve = F.product(1 - F.col("events") / F.col("at_risk")).over(in_class.orderBy("days"))
    return at_risk.select("class", "days", "at_risk", "events", curve.alias("relapse_free"))


def relapse_free_survival_by_class(spark: SparkSession, root: str) -> DataFrame:
    """How long patients stay relapse-free after starting a treatment, as a curve per treatment class."""
    return build_relapse_free_survival(RegistryTables(spark, root))


def treatment_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a subject's episodes whose date ranges overlap, with the overlap length."""
    iv = treatment_intervals(RegistryTables(spark, root))
    pairs = overlapping_pairs(iv, "subjectid", "treatmentid", "start", "end")
    return pairs.select("subjectid", "treatmentid_a", "treatmentid_b",
                        (F.datediff("overlap_end", "overlap_start") + 1).alias("overlap_days"))


def build_treatment_switches(t: RegistryTables) -> DataFrame:
    rep = repaired_episodes(t)
    starts = rep.select("subjectid", "treatmentid", "treatmenttypeid",
                        leading_iso_date("start_repaired").alias("start")).where(
        F.col("start").isNotNull())
    seq = sequence_in_groups(starts, "subjectid", ["start", "treatmentid"], month_bucket("start"),
                             "seq", ["treatmentid", "treatmenttypeid"])
    switches = seq.where((F.col("seq") > 1)
                         & ~F.col("prev_treatmenttypeid").eqNullSafe(F.col("treatmenttypeid")))
    return switches.select(
        "subjectid", F.col("prev_treatmentid").alias("from_treatmentid"),
        F.col("treatmentid").alias("to_treatmentid"),
        F.col("prev_treatmenttypeid").alias("from_type"), F.col("treatmenttypeid").alias("to_type"),
        F.col("start").alias("switch_date"))


def treatment_switches(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's switches from one treatment type to another, in start-date order."""
    return build_treatment_switches(RegistryTables(spark, root))


def build_treatment_type_usage(t: RegistryTables) -> DataFrame:
    usage = t.treatment_episodes.groupBy("treatmenttypeid").agg(
        F.count_distinct("treatmentid").alias("episodes"),
        F.count_distinct("subjectid").alias("subjects"))
    types = t.treatment_types.select(F.col("treatmenttypeid").alias("tid"), "treatmenttype", "class")
    joined = usage.join(types, usage["treatmenttypeid"].eqNullSafe(types["tid"]), "full_outer")
    return joined.select(
        F.coalesce("treatmenttypeid", "tid").alias("treatmenttypeid"), "treatmenttype", "class",
        F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"),
        F.coalesce("subjects", F.lit(0)).cast("long").alias("subjects"))


def treatment_type_usage(spark: SparkSession, root: str) -> DataFrame:
    """Episodes and subjects per treatment type, including unknown and unused types."""
    return build_treatment_type_usage(RegistryTables(spark, root))


def build_relapses_on_treatment(t: RegistryTables) -> DataFrame:
    rel = t.relapses.select("subjectid", "attackid", relapse_date(
        "attackyr", "attackmo", "attackdy").alias("relapse_date")).where(
        F.col("relapse_date").isNotNull()).distinct()
    iv = treatment_intervals(t)
    matched = points_in_intervals(rel, iv, "subjectid", "relapse_date", "start", "end")
    return matched.select("attackid", "treatmentid", "subjectid", "relapse_date",
                          "treatmenttypeid").distinct()


def relapses_on_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Relapses matched to the subject's treatment episodes running on the relapse date."""
    return build_relapses_on_treatment(RegistryTables(spark, root))


class _EpisodesBefore(RegistryTables):
    """Registry tables with treatment episodes limited to rows entered before a time."""

    def __init__(self, base: RegistryTables, before: dt.datetime):
        super().__init__(base.spark, base.root)
        self._cache = dict(base._cache)
        self._cache["treatment_episodes"] = base.treatment_episodes.where(
            F.col("entered_at") < F.lit(before).cast("timestamp_ntz"))


def build_feed_change_delta(t: RegistryTables, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    old = feeds.build_treatments_feed(_EpisodesBefore(t, t1))
    new = feeds.build_treatments_feed(_EpisodesBefore(t, t2))
    changed = new.subtract(old)
    old_ids = old.select(F.col("external_identifier").alias("__old_id")).distinct()
    flagged = changed.join(old_ids, changed["external_identifier"] == old_ids["__old_id"], "left")
    return flagged.select(*feeds.TREATMENT_COLUMNS, F.when(F.col("__old_id").isNull(), F.lit("new"))
                          .otherwise(F.lit("changed")).alias("change"))


def feed_change_delta(spark: SparkSession, root: str, t1: dt.datetime = dt.datetime(2020, 1, 1),
                      t2: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Treatment feed rows new or changed between two entry times."""
    return build_feed_change_delta(RegistryTables(spark, root), t1, t2)
