"""Data-quality reports over the source tables, the feeds and the partner feed.

These replace a manual spreadsheet check before upload: counts, blanks,
repeated keys, orphans, collisions and validation problems, each computed as
grouped aggregations over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regsync.functions.dates import short_date_parse
from regsync.functions.numbers import is_whole_number, lenient_float, lenient_int
from regsync.functions.text import id_suffix, sentinel_recode
from regsync.plans import feeds
from regsync.session import new_run_folder
from regsync.sources.schemas import SOURCE_TABLES, conflict_key
from regsync.sources.tables import RegistryTables

CHILD_FEEDS = ["visits", "attacks", "treatments"]
GENETICS = ["gb_of_c_stat3", "gb_of_c_cd40", "gb_of_a_eps15l1"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stored_feeds(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """Build the four feeds once, write them under ``folder`` and read them back."""
    t = RegistryTables(spark, root)
    out = {}
    for name, build in feeds.FEED_BUILDERS.items():
        build(t).write.parquet(f"{folder}/{name}")
        out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def _long(df: DataFrame, feed: str) -> DataFrame:
    """A one-row frame of metrics turned into (feed, metric, value) rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").cast("long").alias("value"))
        for n in df.columns])).alias("m")).select(F.lit(feed).alias("feed"), "m.metric", "m.value")


def without_patient(children: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Child feed rows whose patient is not among the distinct ids ``__pid``.

    These fit a hash table, so the many child rows need not be sorted for the comparison.
    """
    ids = patient_ids.hint("shuffle_hash")
    return children.join(ids, children["patient_external_identifier"] == ids["__pid"], "left_anti")


def sanity_report(feed_frames: dict[str, DataFrame]) -> DataFrame:
    """Rows, repeated keys, blank cells per column and orphan child rows of each feed."""
    patient_ids = feed_frames["patients"].select(F.col("external_identifier").alias("__pid")).distinct()
    parts = []
    for name, df in feed_frames.items():
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [F.count_if(F.col(f"`{c}`").isNull() | (F.col(f"`{c}`") == "")).alias(f"blank:{c}")
                    for c in df.columns]
        parts.append(_long(df.agg(*metrics), name))
        repeated = (df.groupBy("external_identifier").count()
                    .agg(F.count_if(F.col("count") > 1).alias("repeated_keys")))
        parts.append(_long(repeated, name))
        if name in CHILD_FEEDS:
            orphans = without_patient(df, patient_ids).agg(F.count(F.lit(1)).alias("orphans"))
            parts.append(_long(orphans, name))
    return _union(parts)


def feed_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    """Check the four feeds before upload; the report is written next to the feeds."""
    folder = new_run_folder(spark, "feed_sanity_report")
    report = sanity_report(stored_feeds(spark, root, folder))
    report.write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def repeated_feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every external identifier carried by more than one row of a feed."""
    t = RegistryTables(spark, root)
    parts = []
    for name, build in feeds.FEED_BUILDERS.items():
        counts = build(t).groupBy("external_identifier").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.where(F.col("rows") > 1).select(
            F.lit(name).alias("feed"), "external_identifier", F.col("rows").cast("long")))
    return _union(parts)


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Child feed rows whose patient is not in the patient feed."""
    t = RegistryTables(spark, root)
    patient_ids = feeds.build_patients_feed(t).select(
        F.col("external_identifier").alias("__pid")).distinct()
    parts = []
    for name in CHILD_FEEDS:
        df = feeds.FEED_BUILDERS[name](t).select("external_identifier", "patient_external_identifier")
        orphans = without_patient(df, patient_ids)
        parts.append(orphans.select(F.lit(name).alias("feed"), "external_identifier",
                                    "patient_external_identifier"))
    return _union(parts).distinct()


def alias_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Four-character patient ids shared by several EPIC aliases, and the no-alias group."""
    t = RegistryTables(spark, root)
    members = t.cohort_members.select("subjectid").distinct()
    epic = (t.subject_aliases.where((F.col("alias_type") == "EPIC") & F.col("alias_term1").isNotNull())
            .join(members, "subjectid", "left_semi"))
    shared = (epic.groupBy(id_suffix("alias_term1").alias("suffix")).agg(
        F.count_distinct("alias_term1").alias("alias_terms"),
        F.count_distinct("subjectid").alias("subjects"))
        .where(F.col("alias_terms") >= 2))
    no_alias = (members.join(epic.select("subjectid"), "subjectid", "left_anti")
                .agg(F.count(F.lit(1)).alias("subjects"))
                .where(F.col("subjects") >= 2)
                .select(F.lit(None).cast("string").alias("suffix"), F.lit(0).cast("long").alias("alias_terms"),
                        "subjects"))
    return shared.select("suffix", F.col("alias_terms").cast("long"), F.col("subjects").cast("long")).unionByName(
        no_alias.select("suffix", "alias_terms", F.col("subjects").cast("long")))


def duplicate_profile(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """rows, distinct_rows, repeated_rows and conflicting_keys of one table."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__versions"),
                                              F.sum("__n").alias("__rows"))
    totals = per_key.agg(F.sum("__rows").alias("rows"), F.sum("__versions").alias("distinct_rows"),
                         F.count_if(F.col("__versions") >= 2).alias("conflicting_keys"))
    rows = F.coalesce(F.col("rows"), F.lit(0))
    distinct = F.coalesce(F.col("distinct_rows"), F.lit(0))
    return totals.select(
        F.lit(table).alias("table"), rows.cast("long").alias("rows"),
        distinct.cast("long").alias("distinct_rows"), (rows - distinct).cast("long").alias("repeated_rows"),
        F.col("conflicting_keys").cast("long"))


def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and conflicting repeats of the key in every source table."""
    t = RegistryTables(spark, root)
    return _union([duplicate_profile(t[name], name, conflict_key(name)) for name in SOURCE_TABLES])


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, blank strings and distinct non-NULL values, in one shuffle."""
    cells = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`").cast("string")
        is_string = isinstance(field.dataType, StringType)
        blank = (value.isNotNull() & (F.regexp_replace(value, r"\s", "") == "")) if is_string else F.lit(False)
        cells.append(F.struct(F.lit(field.name).alias("column"), value.alias("value"),
                              blank.alias("blank")))
    long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    per_value = long.groupBy("column", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"))
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return columns.join(out, "column", "left").select(
        F.lit(table).alias("table"), "column",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")])


def source_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blank strings and distinct values of every source table column."""
    t = RegistryTables(spark, root)
    return _union([null_profile(t[name], name) for name in SOURCE_TABLES])


def conflicting_relapse_versions(spark: SparkSession, root: str) -> DataFrame:
    """Relapses recorded in more than one version, with first and last entry times."""
    rel = RegistryTables(spark, root).relapses
    payload = [c for c in rel.columns if c != "entered_at"]
    versions = rel.groupBy(*payload).agg(F.min("entered_at").alias("first"),
                                         F.max("entered_at").alias("last"))
    per = versions.groupBy("attackid").agg(
        F.count(F.lit(1)).alias("versions"), F.min("first").alias("first_entered"),
        F.max("last").alias("last_entered"),
        F.max(F.struct(F.col("last"), F.col("fullyrecovered"))).alias("latest"))
    return per.where(F.col("versions") >= 2).select(
        "attackid", F.col("versions").cast("long"), "first_entered", "last_entered",
        F.col("latest.fullyrecovered").cast("int").alias("latest_fullyrecovered"))


def implausible_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Visit measurements outside their scales: EDSS steps, walk and peg limits, MSSS range."""
    t = RegistryTables(spark, root)

    def rule(df, source, measure, broken):
        return df.where(F.col(measure).isNotNull() & broken(F.col(measure))).select(
            F.lit(source).alias("source"), "visitid", F.lit(measure).alias("measure"),
            F.col(measure).cast("string").alias("value"))

    edss_bad = lambda c: (c < 0) | (c > 10) | ((c * 2) % 1 != 0)
    walk_bad = lambda c: (c > 180.0) | (c < 1.0)
    peg_bad = lambda c: (c > 300.0) | (c < 1.0)
    msss_bad = lambda c: (c < 0) | (c > 10)
    parts = [rule(t.visit_tests, "visit_tests", "actualedss", edss_bad),
             rule(t.visit_tests, "visit_tests", "walk_trial1", walk_bad),
             rule(t.visit_tests, "visit_tests", "walk_trial2", walk_bad),
             rule(t.peg_tests, "peg_tests", "trial1", peg_bad),
             rule(t.peg_tests, "peg_tests", "trial2", peg_bad),
             rule(t.clinic_visits, "clinic_visits", "msss", msss_bad)]
    return _union(parts).distinct()


def distinct_partner_lines(t: RegistryTables) -> DataFrame:
    """Partner lines, one per (file_name, line_no) (rows sharing them are copies)."""
    return t.partner_subject_feed.distinct()


def validate_partner_lines(lines: DataFrame) -> DataFrame:
    """Each line with its sorted list of problems and whether it is valid."""
    ext_ok = F.coalesce(F.trim("external_identifier").rlike(r"^\d+$"), F.lit(False))
    src_ok = F.coalesce(F.trim("source_id").isin("2", "6"), F.lit(False))
    dob_blank = F.col("dob").isNull() | (F.trim("dob") == "")
    bad_dob = ~dob_blank & short_date_parse("dob").isNull()
    bad_gen = reduce(lambda a, b: a | b, [
        F.coalesce(F.col(g).isNotNull() & (F.trim(g) != "") & ~is_whole_number(g), F.lit(False))
        for g in GENETICS])
    problems = F.array(
        F.when(~ext_ok, F.lit("bad_external_identifier")), F.when(~src_ok, F.lit("bad_source_id")),
        F.when(dob_blank, F.lit("missing_dob")), F.when(bad_dob, F.lit("bad_dob")),
        F.when(bad_gen, F.lit("bad_genetics")))
    problems = F.array_sort(F.filter(problems, lambda p: p.isNotNull()))
    return lines.withColumn("problems", problems).withColumn("is_valid", F.size("problems") == 0)


def partner_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every partner line with its problems; invalid lines are written to a quarantine table."""
    lines = distinct_partner_lines(RegistryTables(spark, root))
    checked = validate_partner_lines(lines)
    folder = new_run_folder(spark, "partner_feed_validation")
    checked.where(~F.col("is_valid")).write.parquet(f"{folder}/quarantine")
    checked.where(F.col("is_valid")).drop("problems", "is_valid").write.parquet(f"{folder}/valid")
    return spark.read.parquet(f"{folder}/quarantine").select(
        "file_name", "line_no", "is_valid", "problems").unionByName(
        spark.read.parquet(f"{folder}/valid").select(
            "file_name", "line_no", F.lit(True).alias("is_valid"),
            F.array().cast("array<string>").alias("problems")))


def lenient_number_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Partner identifiers and genetics values read as numbers the lenient way."""
    lines = distinct_partner_lines(RegistryTables(spark, root))
    return lines.select("file_name", "line_no",
                        lenient_int("source_id").alias("source_id_int"),
                        lenient_int("external_identifier").alias("external_identifier_int"),
                        *[lenient_float(g).alias(g) for g in GENETICS])


def short_date_parse_job(spark: SparkSession, root: str) -> DataFrame:
    """Partner birth dates parsed from month/day/two-digit year or ISO text."""
    lines = distinct_partner_lines(RegistryTables(spark, root))
    return lines.select("file_name", "line_no", "dob", short_date_parse("dob").alias("dob_date"))


def patient_alias_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort member's EPIC, MRI and MRN identifiers, matching roles leniently."""
    t = RegistryTables(spark, root)
    members = t.cohort_members.select("subjectid").distinct()
    role = F.upper(F.rtrim("alias_type"))
    aliases = (t.subject_aliases.where(F.col("alias_term1").isNotNull())
               .select("subjectid", role.alias("role"), F.rtrim("alias_term1").alias("term")))
    per = aliases.groupBy("subjectid").agg(
        F.min(F.when(F.col("role") == "EPIC", F.col("term"))).alias("epic_term"),
        F.count_distinct(F.when(F.col("role") == "EPIC", F.col("term"))).alias("epic_count"),
        F.min(F.when(F.col("role") == "MRI", F.col("term"))).alias("mri_ms_id"),
        F.min(F.when(F.col("role") == "MRN", F.col("term"))).alias("patient_identifier"))
    joined = members.join(per, "subjectid", "left")
    return joined.select("subjectid", "epic_term",
                         F.coalesce(F.col("epic_count"), F.lit(0)).cast("long").alias("epic_count"),
                         id_suffix("epic_term").alias("external_identifier"), "mri_ms_id",
                         "patient_identifier")


def latest_partner_patients(lines: DataFrame) -> DataFrame:
    """Per partner key, the last delivered line (by file_name, line_no), cleaned.

    Lines without an external identifier are not keyed and are left out.
    """
    keyed = lines.where(F.col("external_identifier").isNotNull() & (F.trim("external_identifier") != ""))
    payload = [c for c in lines.columns if c not in ("source_id", "external_identifier", "file_name", "line_no")]
    latest = keyed.groupBy("source_id", "external_identifier").agg(
        F.max(F.struct("file_name", "line_no", *payload)).alias("l"))
    return latest.select(
        "source_id", "external_identifier", "l.first_name", "l.last_name", "l.dob", "l.gender",
        sentinel_recode("l.handedness", "U", "").alias("handedness"),
        *[lenient_float(f"l.{g}").alias(g) for g in GENETICS],
        "l.mri_ms_id", "l.file_name", "l.line_no")


def partner_registry_match(spark: SparkSession, root: str) -> DataFrame:
    """Partner patients linked to registry subjects through the MRI study identifier."""
    t = RegistryTables(spark, root)
    partners = latest_partner_patients(t.partner_subject_feed).select(
        "source_id", "external_identifier", "mri_ms_id")
    mri = (t.subject_aliases.where(F.col("alias_type") == "MRI")
           .select("subjectid", F.rtrim("alias_term1").alias("__term")).distinct())
    joined = partners.join(mri, partners["mri_ms_id"] == mri["__term"], "left")
    matches = joined.groupBy("source_id", "external_identifier").agg(
        F.count_distinct("subjectid").alias("matches"))
    return (joined.select("source_id", "external_identifier", "mri_ms_id", "subjectid").distinct()
            .join(matches, ["source_id", "external_identifier"], "inner")
            .select("source_id", "external_identifier", "mri_ms_id", "subjectid",
                    F.col("matches").cast("long")))
