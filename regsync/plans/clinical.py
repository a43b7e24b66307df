"""Clinical analytics over visits, disability scores and relapses.

Per-subject results are grouped aggregations (partial aggregation on the
map side, so a subject with a tenth of all visits costs no more than a
partial sum per task). Ordered per-subject work (numbering, previous values,
as-of lookups) uses the bucketed operators in :mod:`regsync.operators.ordered`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.functions.dates import relapse_date
from regsync.operators.ordered import month_bucket, running_max_in_groups, sequence_in_groups
from regsync.sources.tables import RegistryTables

DAYS_PER_YEAR = 365.25


def normalised_course(c: Column | str) -> Column:
    """Disease course with surrounding white space removed and upper-cased; NULL/blank is UNKNOWN."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("UNKNOWN")).otherwise(cleaned)


def dated_visits(t: RegistryTables) -> DataFrame:
    """Distinct visits with an exam date: visitid, subjectid, examdate."""
    return (t.clinic_visits.where(F.col("examdate").isNotNull())
            .select("visitid", "subjectid", "examdate").distinct())


def visit_edss(t: RegistryTables) -> DataFrame:
    """Per visit id, the greatest non-NULL EDSS among its test rows."""
    return (t.visit_tests.where(F.col("actualedss").isNotNull())
            .groupBy("visitid").agg(F.max("actualedss").alias("edss")))


def scored_visits(t: RegistryTables) -> DataFrame:
    """Dated visits with an EDSS: visitid, subjectid, examdate, edss."""
    return dated_visits(t).join(visit_edss(t), "visitid", "inner")


def dated_relapses(t: RegistryTables) -> DataFrame:
    """Distinct (subjectid, attackid, relapse_date) for relapses with a real date."""
    rel = t.relapses.select(
        "subjectid", "attackid",
        relapse_date("attackyr", "attackmo", "attackdy").alias("relapse_date"))
    return rel.where(F.col("relapse_date").isNotNull()).distinct()


def build_annualized_relapse_rate(t: RegistryTables) -> DataFrame:
    span = dated_visits(t).groupBy("subjectid").agg(
        F.min("examdate").alias("first_visit"), F.max("examdate").alias("last_visit"))
    rel = t.relapses.select("subjectid", "attackid", "attackyr")
    in_span = (F.col("attackyr") >= F.year("first_visit")) & (F.col("attackyr") <= F.year("last_visit"))
    # Relapses stand on the left of an inner join, where Spark can split a subject that has many.
    counts = rel.join(span, "subjectid").where(in_span).groupBy("subjectid").agg(F.count_distinct("attackid").alias("found"))
    per = span.join(counts, "subjectid", "left").withColumn("relapses", F.coalesce("found", F.lit(0)))
    years = F.datediff("last_visit", "first_visit") / F.lit(DAYS_PER_YEAR)
    return per.select(
        "subjectid", "first_visit", "last_visit", years.alias("followup_years"),
        F.col("relapses").cast("long").alias("relapses"),
        F.when(years == 0, F.lit(None).cast("double"))
        .otherwise(F.col("relapses") / years).alias("arr"))


def annualized_relapse_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's relapses per year of follow-up between first and last visit."""
    return build_annualized_relapse_rate(RegistryTables(spark, root))


def build_edss_progression(t: RegistryTables) -> DataFrame:
    scored = scored_visits(t)
    per = scored.groupBy("subjectid").agg(
        F.min(F.struct(F.col("examdate"), (-F.col("edss")).alias("neg"))).alias("first"),
        F.max(F.struct("examdate", "edss")).alias("last"),
        F.count_distinct("visitid").alias("scored_visits"))
    first_edss = (-F.col("first.neg")).cast("decimal(3,1)")
    last_edss = F.col("last.edss").cast("decimal(3,1)")
    return per.select(
        "subjectid", F.col("first.examdate").alias("first_date"), first_edss.alias("first_edss"),
        F.col("last.examdate").alias("last_date"), last_edss.alias("last_edss"),
        (last_edss - first_edss).cast("decimal(4,1)").alias("edss_change"),
        F.col("scored_visits").cast("long"))


def edss_progression(spark: SparkSession, root: str) -> DataFrame:
    """EDSS at each subject's first and last scored visit, and the change."""
    return build_edss_progression(RegistryTables(spark, root))


def build_visit_intervals(t: RegistryTables) -> DataFrame:
    seq = sequence_in_groups(dated_visits(t), "subjectid", ["examdate", "visitid"],
                             month_bucket("examdate"), "visit_number", ["examdate"])
    return seq.select("visitid", "subjectid", "examdate", "visit_number",
                      F.datediff("examdate", "prev_examdate").alias("gap_days"))


def visit_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's visits numbered in time order with days since the previous one."""
    return build_visit_intervals(RegistryTables(spark, root))


def build_latest_visit(t: RegistryTables) -> DataFrame:
    members = t.cohort_members.select("subjectid").distinct()
    visits = t.clinic_visits.where(F.col("examdate").isNotNull()).join(members, "subjectid", "left_semi")
    latest = visits.groupBy("subjectid").agg(
        F.max(F.struct("examdate", "visitid", "diseasecourse", "ageatexam")).alias("v"))
    latest = latest.select("subjectid", "v.visitid", "v.examdate", "v.diseasecourse", "v.ageatexam")
    return (latest.join(visit_edss(t), "visitid", "left")
            .select("subjectid", "visitid", "examdate", "diseasecourse", "ageatexam",
                    F.col("edss").cast("decimal(3,1)")))


def latest_visit_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort member's most recent visit with its disease course and EDSS."""
    return build_latest_visit(RegistryTables(spark, root))


def cohort_course_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members per disease course at their latest visit, with mean age and EDSS."""
    latest = build_latest_visit(RegistryTables(spark, root))
    return latest.groupBy(normalised_course("diseasecourse").alias("course")).agg(
        F.count(F.lit(1)).cast("long").alias("subjects"),
        F.avg("ageatexam").cast("double").alias("mean_age"),
        F.avg(F.col("edss").cast("double")).alias("mean_edss"))


def build_visit_nearest_relapse(t: RegistryTables) -> DataFrame:
    visits = dated_visits(t).select(
        "subjectid", F.col("examdate").alias("event_date"), F.lit(1).alias("kind"),
        F.col("visitid").alias("event_id"), F.lit(None).cast("struct<d:date,a:bigint>").alias("rel"))
    rels = dated_relapses(t).select(
        "subjectid", F.col("relapse_date").alias("event_date"), F.lit(0).alias("kind"),
        F.col("attackid").alias("event_id"),
        F.struct(F.col("relapse_date").alias("d"), F.col("attackid").alias("a")).alias("rel"))
    events = visits.unionByName(rels)
    carried = running_max_in_groups(events, "subjectid", ["event_date", "kind", "event_id"],
                                    month_bucket("event_date"), F.col("rel"), "latest")
    out = carried.where(F.col("kind") == 1)
    return out.select(
        F.col("event_id").alias("visitid"), "subjectid",
        F.col("latest.a").alias("attackid"), F.col("latest.d").alias("relapse_date"),
        F.datediff("event_date", "latest.d").alias("days_since"))


def visit_nearest_relapse(spark: SparkSession, root: str) -> DataFrame:
    """For each visit, the subject's latest relapse on or before the exam date."""
    return build_visit_nearest_relapse(RegistryTables(spark, root))


def progression_threshold(baseline: Column) -> Column:
    """EDSS increase that counts as worsening: 1.5 from 0, 1.0 up to 5.5, 0.5 above."""
    return (F.when(baseline == 0, F.lit(1.5)).when(baseline <= 5.5, F.lit(1.0))
            .otherwise(F.lit(0.5)))


def build_confirmed_progression(t: RegistryTables, confirm_days: int = 84) -> DataFrame:
    """Subjects whose EDSS worsening from baseline lasts for at least ``confirm_days``.

    Baseline is the first scored day; a day counts with its greatest EDSS. A day is
    worse when it reaches baseline plus the threshold. Worse days without a better one
    between them form a run, and a run is confirmed by its first day that lies
    ``confirm_days`` or more after its start. Each subject's first confirmed run is
    returned.
    """
    daily = scored_visits(t).groupBy("subjectid", "examdate").agg(F.max("edss").cast("double").alias("edss"))
    base = daily.groupBy("subjectid").agg(F.min(F.struct("examdate", "edss")).alias("b")).select(
        "subjectid", F.col("b.examdate").alias("baseline_date"), F.col("b.edss").alias("baseline_edss"))
    level = F.col("baseline_edss") + progression_threshold(F.col("baseline_edss"))
    better = F.when(F.col("edss") < level, F.col("examdate"))
    days = running_max_in_groups(daily.join(base, "subjectid"), "subjectid", ["examdate"],
                                 month_bucket("examdate"), better, "last_better")
    # The baseline day is below its own level, so every worse day has a better one before it.
    worse = days.where(F.col("edss") >= level)
    runs = worse.groupBy("subjectid", "last_better").agg(F.min(F.struct("examdate", "edss")).alias("p"))
    confirmed = (worse.join(runs, ["subjectid", "last_better"])
                 .where(F.datediff("examdate", F.col("p.examdate")) >= confirm_days)
                 .groupBy("subjectid", "baseline_date", "baseline_edss")
                 .agg(F.min(F.struct("p", "examdate", "edss")).alias("c")))
    return confirmed.select("subjectid", "baseline_date", "baseline_edss",
                            F.col("c.p.examdate").alias("progression_date"),
                            F.col("c.p.edss").alias("progression_edss"),
                            F.col("c.examdate").alias("confirmation_date"),
                            F.col("c.edss").alias("confirmed_edss"))


def confirmed_disability_progression(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with EDSS worsening confirmed at a visit at least 12 weeks later."""
    return build_confirmed_progression(RegistryTables(spark, root))


def build_relapse_free_interval(t: RegistryTables) -> DataFrame:
    span = dated_visits(t).groupBy("subjectid").agg(
        F.min("examdate").alias("first_visit"), F.max("examdate").alias("last_visit"))
    relapsed = (dated_relapses(t).join(span, "subjectid")
                .where((F.col("relapse_date") > F.col("first_visit")) & (F.col("relapse_date") <= F.col("last_visit")))
                .groupBy("subjectid").agg(F.min("relapse_date").alias("relapse_date")))
    end = F.coalesce("relapse_date", "last_visit")
    return span.join(relapsed, "subjectid", "left").select(
        "subjectid", "first_visit", "last_visit", end.alias("end_date"),
        F.datediff(end, "first_visit").alias("days"), F.col("relapse_date").isNotNull().alias("relapsed"))


def relapse_free_interval(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's days from the first visit to the next relapse, censored at the last visit."""
    return build_relapse_free_interval(RegistryTables(spark, root))


def build_relapse_counts_distinct(t: RegistryTables) -> DataFrame:
    members = t.cohort_members.select("subjectid").distinct()
    onset = t.subject_profile.groupBy("subjectid").agg(F.min("onsetyear").alias("onset_year"))
    rel = t.relapses.select("subjectid", "attackid", "attackyr")
    base = members.join(onset, "subjectid", "left")
    in_window = ((F.col("attackyr") >= F.col("onset_year"))
                 & (F.col("attackyr") <= F.col("onset_year") + 5))
    counts = rel.join(base, "subjectid").groupBy("subjectid").agg(
        F.count_distinct("attackid").alias("relapses_total"),
        F.count_distinct(F.when(in_window, F.col("attackid"))).alias("in_window"))
    per = base.join(counts, "subjectid", "left").fillna(0, ["relapses_total", "in_window"])
    return per.select(
        "subjectid", F.col("onset_year").cast("int"), F.col("relapses_total").cast("long"),
        F.when(F.col("onset_year").isNull(), F.lit(None).cast("long"))
        .otherwise(F.col("in_window").cast("long")).alias("relapses_onset_to_year_5"))


def relapse_counts_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort member's distinct relapses, overall and within five years of onset."""
    return build_relapse_counts_distinct(RegistryTables(spark, root))


def build_relapse_counts_by_year(t: RegistryTables) -> DataFrame:
    rel = t.relapses.where(F.col("attackyr").isNotNull())
    agg = rel.rollup("attackyr", "attackmo").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("attackid").alias("relapses"),
        F.count_distinct("subjectid").alias("subjects"))
    level = (F.when(F.col("gid") == 0, F.lit("year_month")).when(F.col("gid") == 1, F.lit("year"))
             .otherwise(F.lit("all")))
    return agg.select(level.alias("level"), F.col("attackyr").cast("int").alias("year"),
                      F.col("attackmo").cast("int").alias("month"),
                      F.col("relapses").cast("long"), F.col("subjects").cast("long"))


def relapse_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct relapses and subjects per year and month, with yearly subtotals and a total."""
    return build_relapse_counts_by_year(RegistryTables(spark, root))


def build_changed_subjects(t: RegistryTables, since: dt.datetime) -> DataFrame:
    ts = F.lit(since).cast("timestamp_ntz")
    parts = [
        t.relapses.where(F.col("entered_at") >= ts).select(
            "subjectid", F.lit("r").alias("kind"), F.col("attackid").alias("id")),
        t.clinic_visits.where(F.col("entered_at") >= ts).select(
            "subjectid", F.lit("v").alias("kind"), F.col("visitid").alias("id")),
        t.treatment_episodes.where(F.col("entered_at") >= ts).select(
            "subjectid", F.lit("t").alias("kind"), F.col("treatmentid").alias("id")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return rows.groupBy("subjectid").agg(
        F.count_if(F.col("kind") == "r").cast("long").alias("new_relapses"),
        F.count_if(F.col("kind") == "v").cast("long").alias("new_visits"),
        F.count_if(F.col("kind") == "t").cast("long").alias("new_treatments"))


def changed_subjects_since(spark: SparkSession, root: str,
                           since: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Subjects with relapse, visit or treatment rows entered at or after ``since``."""
    return build_changed_subjects(RegistryTables(spark, root), since)


def build_cohort_coverage(t: RegistryTables) -> DataFrame:
    members = t.cohort_members.select("subjectid").distinct()
    epic = (t.subject_aliases.where((F.col("alias_type") == "EPIC") & F.col("alias_term1").isNotNull())
            .select("subjectid").distinct().withColumn("has_epic", F.lit(True)))
    phi = t.subject_phi.select("subjectid").distinct().withColumn("has_phi", F.lit(True))
    profile = t.subject_profile.select("subjectid").distinct().withColumn("has_profile", F.lit(True))
    visits = t.clinic_visits.groupBy("subjectid").agg(F.count_distinct("visitid").alias("visits"))
    rels = t.relapses.groupBy("subjectid").agg(F.count_distinct("attackid").alias("relapses"))
    treats = t.treatment_episodes.groupBy("subjectid").agg(
        F.count_distinct("treatmentid").alias("treatments"))
    out = members
    for part in (epic, phi, profile, visits, rels, treats):
        out = out.join(part, "subjectid", "left")
    return out.select(
        "subjectid",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_epic", "has_phi", "has_profile")],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("visits", "relapses", "treatments")])


def cohort_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each cohort member, which records exist and how many."""
    return build_cohort_coverage(RegistryTables(spark, root))


def build_lab_completeness(t: RegistryTables) -> DataFrame:
    from regsync.sources.schemas import LAB_COLUMNS
    labs = t.lab_panels
    present = [F.max((F.col(c).isNotNull() & (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") != ""))
                     .cast("int")).alias(c) for c in LAB_COLUMNS]
    per_visit = labs.groupBy("visitid").agg(*present)
    totals = per_visit.agg(F.count(F.lit(1)).alias("visits"),
                           *[F.sum(c).alias(c) for c in LAB_COLUMNS])
    stacked = totals.select("visits", F.explode(F.array(*[
        F.struct(F.lit(c).alias("lab"), F.col(c).alias("reported")) for c in LAB_COLUMNS])).alias("s"))
    return stacked.select(
        F.col("s.lab").alias("lab"), F.col("visits").cast("long"),
        F.coalesce(F.col("s.reported"), F.lit(0)).cast("long").alias("reported"),
        F.try_divide(F.coalesce(F.col("s.reported"), F.lit(0)), F.col("visits")).cast("double").alias("share"))


def lab_completeness(spark: SparkSession, root: str) -> DataFrame:
    """For each screening lab, the visits with a lab panel that report a result."""
    return build_lab_completeness(RegistryTables(spark, root))


def build_subject_timeline(t: RegistryTables) -> DataFrame:
    """Visits, relapses and treatment starts and ends as one dated, numbered event list."""
    from regsync.functions.dates import leading_iso_date, partial_date_end, partial_date_start

    visits = dated_visits(t).select("subjectid", F.col("examdate").alias("event_date"),
                                    F.lit("visit").alias("event_type"), F.col("visitid").alias("event_id"))
    relapses = (dated_relapses(t).groupBy("attackid").agg(
        F.min(F.struct("relapse_date", "subjectid")).alias("r"))
        .select(F.col("r.subjectid").alias("subjectid"), F.col("r.relapse_date").alias("event_date"),
                F.lit("relapse").alias("event_type"), F.col("attackid").alias("event_id")))
    episodes = t.treatment_episodes.select("treatmentid", "subjectid", "startdate", "enddate").distinct()
    starts = episodes.select("subjectid", leading_iso_date(partial_date_start("startdate")).alias("event_date"),
                             F.lit("treatment_start").alias("event_type"),
                             F.col("treatmentid").alias("event_id"))
    ends = episodes.select("subjectid", leading_iso_date(partial_date_end("enddate")).alias("event_date"),
                           F.lit("treatment_end").alias("event_type"),
                           F.col("treatmentid").alias("event_id"))
    events = (visits.unionByName(relapses).unionByName(starts.where(F.col("event_date").isNotNull()))
              .unionByName(ends.where(F.col("event_date").isNotNull())))
    seq = sequence_in_groups(events, "subjectid", ["event_date", "event_type", "event_id"],
                             month_bucket("event_date"), "seq")
    return seq.select("subjectid", "event_date", "event_type", "event_id", "seq")


def subject_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One dated event list per subject (visits, relapses, treatment starts and ends), numbered."""
    return build_subject_timeline(RegistryTables(spark, root))
