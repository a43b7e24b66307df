"""The four extract feeds: patients, visits, relapses (attacks) and treatments.

Each feed flattens the normalised source tables into the API's vocabulary and
renders every value as text (NULL as blank), except the four-character
patient identifier, which stays NULL when a subject has no EPIC alias. Rows
equal in every column appear once, as in a SQL ``UNION``.

Plans are written so that Spark never materialises a fan-out it does not
need: satellite tables are projected to the text they contribute and made
distinct before they are joined, and the patient feed aggregates per subject
before joining, so its relapse count never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regsync.functions.text import as_text, id_suffix, null_to_blank, presence_flag
from regsync.operators.relational import dimension_lookup, partitions_for, role_rows
from regsync.session import new_run_folder
from regsync.sources.csv_dialects import write_feed_csv
from regsync.sources.schemas import LAB_COLUMNS, SYMPTOM_COLUMNS
from regsync.sources.tables import RegistryTables

SOURCE_ID = "8"

ATTACK_COLUMNS = [
    "patient_external_identifier", "external_identifier", "year", "month", "day",
    "optic_neuritis", "optic_neuritis_side", "cerebellar", "long_tract_motor", "cognitive",
    "brainstem", "spinal_cord", "long_tract_sensory", "unknown_system_affected", "steroids_used",
    "fully_recovered", "patient_source_id", "source_id"]

# Relapse feed columns taken from the relapses table, in output order.
ATTACK_SOURCES = [
    ("external_identifier", "attackid"), ("year", "attackyr"), ("month", "attackmo"),
    ("day", "attackdy"), ("optic_neuritis", "on"), ("optic_neuritis_side", "onside"),
    ("cerebellar", "cer"), ("long_tract_motor", "ltm"), ("cognitive", "cog"),
    ("brainstem", "bs"), ("spinal_cord", "sc"), ("long_tract_sensory", "lts"),
    ("unknown_system_affected", "unk"), ("steroids_used", "steroids"),
    ("fully_recovered", "fullyrecovered")]

# Treatment feed columns taken from the episodes and their types.
TREATMENT_SOURCES = [
    ("external_identifier", "treatmentid"), ("end_date", "enddate"), ("name", "treatmenttype"),
    ("start_date", "startdate"), ("category", "class"), ("dosage", "dosage"),
    ("treatment_stopped_due_to_efficacy", "stoppedefficacy")]

TREATMENT_COLUMNS = [
    "external_identifier", "end_date", "name", "start_date", "category", "dosage",
    "patient_source_id", "patient_external_identifier", "source_id",
    "treatment_stopped_due_to_efficacy"]

VISIT_COLUMNS = [
    "patient_external_identifier", "external_identifier", "date", "age_at_visit",
    "disease_duration", "disease_course", "msss", "edss", "fssc_visual", "fssc_brainstem",
    "fssc_pyramidal", "fssc_cerebellar", "fssc_sensory", "fssc_bowel", "fssc_mental",
    "pasat_score", "nhpt_dominant_time", "nhpt_nondominant_time", "nhpt_nondominant_incomplete",
    "timed_walk_trial1_ankle_foot_orthotic_used", "timed_walk_trial1_assistance",
    "timed_walk_trial1_incomplete", "timed_walk_trial2_ankle_foot_orthotic_used",
    "timed_walk_trial2_assistance", "timed_walk_trial2_incomplete", "pasat_incomplete",
    "sdmt_score", "sdmt_incomplete", "timed_walk_trial1_time", "timed_walk_trial2_time",
    "acute_transverse_myelitis", "optic_neuritis", "internuclear_ophthalmoplegia",
    "motor_weakness", "sensory_disturbance", "ataxia", "bladder_disturbance",
    "bowel_disturbance", "myelopathy", "cognitive_disturbance", "visual_loss", "serum_b12",
    "vitamin_d_level", "hltv_1_or_hiv_1_titers", "sed_rate", "rheumatoid_factor",
    "antinuclear_antibodies", "antidna_antibodies", "sjogrens_antibodies", "serum_vdrl",
    "angiotensin_converting_enzyme", "chest_x_ray", "borrelia_serology", "vlcfa",
    "lactate_pyruvate", "urine_porphyine_screen", "complete_blood_count", "patient_source_id",
    "source_id"]

# Visit feed names of the clinic_visits symptom flags, in the order of SYMPTOM_COLUMNS.
SYMPTOM_NAMES = [
    "acute_transverse_myelitis", "optic_neuritis", "internuclear_ophthalmoplegia",
    "motor_weakness", "sensory_disturbance", "ataxia", "bladder_disturbance",
    "bowel_disturbance", "myelopathy", "cognitive_disturbance", "visual_loss"]

# Visit feed names of the lab_panels columns, in the order of LAB_COLUMNS.
LAB_NAMES = [
    "serum_b12", "vitamin_d_level", "hltv_1_or_hiv_1_titers", "sed_rate", "rheumatoid_factor",
    "antinuclear_antibodies", "antidna_antibodies", "sjogrens_antibodies", "serum_vdrl",
    "angiotensin_converting_enzyme", "chest_x_ray", "borrelia_serology", "vlcfa",
    "lactate_pyruvate", "urine_porphyine_screen", "complete_blood_count"]

# Visit feed columns from clinic_visits.
VISIT_PAIRS = [
    ("date", "examdate"), ("age_at_visit", "ageatexam"), ("disease_duration", "diseaseduration"),
    ("disease_course", "diseasecourse"), ("msss", "msss"), *zip(SYMPTOM_NAMES, SYMPTOM_COLUMNS)]
# Visit feed columns from visit_tests.
VISIT_TEST_PAIRS = [
    ("edss", "actualedss"), ("fssc_visual", "visual"), ("fssc_brainstem", "brainstem"),
    ("fssc_pyramidal", "pyramidal"), ("fssc_cerebellar", "cerebellar"), ("fssc_sensory", "sensory"),
    ("fssc_bowel", "bowel"), ("fssc_mental", "mental"), ("pasat_score", "totalscore"),
    ("timed_walk_trial1_ankle_foot_orthotic_used", "trial1afo"),
    ("timed_walk_trial1_assistance", "trial1assistivedevice"),
    ("timed_walk_trial2_assistance", "trial2assistivedevice"), ("sdmt_score", "score"),
    ("timed_walk_trial1_time", "walk_trial1"), ("timed_walk_trial2_time", "walk_trial2")]

# Both walks show the orthotic of the first, which is carried once.
SHOWN_AGAIN = {"timed_walk_trial2_ankle_foot_orthotic_used": "timed_walk_trial1_ankle_foot_orthotic_used"}

PATIENT_COLUMNS = [
    "external_identifier", "first_name", "last_name", "middle_name", "suffix", "alt_last_name",
    "dob", "mri_ms_id", "source_id", "alcohol_weekly_frequency", "smoker_status",
    "cigarettes_per_day", "handedness", "caffeine_daily_frequency", "overweight",
    "overweight_as_child", "overweight_as_teen", "overweight_as_young_adult",
    "overweight_as_adult", "overweight_as_older_adult", "years_of_education",
    "year_converted_rr_to_sp", "age_of_onset", "year_of_onset", "relapse_count_onset_to_year_5",
    "african_american", "caucasian", "hispanic", "asian_pacific", "special_population",
    "other_ethnicity", "birth_country", "maternal_birth_country", "paternal_birth_country",
    "smoking_start_age", "smoking_quit_age", "family_history", "gender", "patient_identifier"]

# Patient feed columns from subject_phi.
PHI_PAIRS = [
    ("first_name", "firstname"), ("last_name", "lastname"), ("middle_name", "middlename"),
    ("suffix", "suffix"), ("alt_last_name", "altlastname"), ("dob", "dob"),
    ("birth_country", "birthcountry"), ("maternal_birth_country", "motherbirthcountry"),
    ("paternal_birth_country", "fatherbirthcountry")]
# Patient feed columns from subject_profile.
PROFILE_PAIRS = [
    ("alcohol_weekly_frequency", "drinkfreq"), ("smoker_status", "smokerstatus"),
    ("cigarettes_per_day", "numcigs"), ("handedness", "handedness"),
    ("caffeine_daily_frequency", "caffeinefreq"), ("overweight", "overweight"),
    ("overweight_as_child", "owtchild"), ("overweight_as_teen", "owtteen"),
    ("overweight_as_young_adult", "owtyoungadult"), ("overweight_as_adult", "owtadult"),
    ("overweight_as_older_adult", "owtolder"), ("years_of_education", "yrseducation"),
    ("year_converted_rr_to_sp", "yrrrsp"), ("age_of_onset", "ageofonset"),
    ("year_of_onset", "onsetyear"),
    ("african_american", "aa_flag"), ("caucasian", "caucasian_flag"),
    ("hispanic", "hispanic_flag"), ("asian_pacific", "asianpacific_flag"),
    ("special_population", "specialpops_flag"), ("other_ethnicity", "other_flag"),
    ("family_history", "familyhxofms"), ("gender", "gender")]


def epic_suffixes(aliases: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct (subjectid, patient_external_identifier) over a subject's EPIC aliases.

    Only the four-character suffix reaches a feed, so aliases that share it
    are merged before any join, which keeps the fan-out to what the output shows.
    """
    return (role_rows(aliases, "alias_type", "EPIC", collation)
            .select("subjectid", id_suffix("alias_term1").alias("patient_external_identifier"))
            .distinct())


def build_attacks_feed(t: RegistryTables) -> DataFrame:
    """Relapses of cohort members with the member's EPIC suffix, as distinct text rows."""
    rel = t.relapses.select("subjectid", *[src for _, src in ATTACK_SOURCES])
    joined = (t.cohort_members.join(rel, "subjectid", "inner")
              .join(epic_suffixes(t.subject_aliases), "subjectid", "left"))
    return _distinct_text(joined, ATTACK_SOURCES, ATTACK_COLUMNS)


def treatment_feed_rows(episodes: DataFrame, types: DataFrame, aliases: DataFrame,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Treatment feed rows for the given episodes, as distinct text; ``keep`` names episode
    columns carried along unrendered (for example the entry time of a streamed row).

    Types are looked up after the aliases, so that their names are not shuffled to join these.
    """
    episodes = episodes.select(
        "treatmentid", "subjectid", "treatmenttypeid", "startdate", "enddate", "dosage",
        "stoppedefficacy", *keep)
    joined = episodes.join(epic_suffixes(aliases), "subjectid", "left")
    typed = dimension_lookup(joined, types, "treatmenttypeid")
    return _distinct_text(typed, TREATMENT_SOURCES, TREATMENT_COLUMNS, keep)


def build_treatments_feed(t: RegistryTables) -> DataFrame:
    """Every treatment episode (cohort or not) with its type and EPIC suffix, as distinct text."""
    return treatment_feed_rows(t.treatment_episodes, t.treatment_types, t.subject_aliases)


def _values(table: DataFrame, pairs: list[tuple[str, str]]) -> list[Column]:
    """Columns of ``table`` under their feed names, numbers and dates as they are.

    These take half the room of their text. A missing text is a blank, since both are
    shown as one and rows that differ only in that are repeats.
    """
    return [(F.coalesce(src, F.lit("")) if isinstance(table.schema[src].dataType, StringType) else F.col(src)).alias(name)
            for name, src in pairs]


def _distinct_text(joined: DataFrame, pairs: list[tuple[str, str]], columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The feed ``columns`` of ``joined`` as distinct text, and the columns ``keep`` as they are.

    Rows are made distinct by their values, which are shuffled for it, and become text then.
    """
    rows = joined.select("patient_external_identifier", *_values(joined, pairs), *keep).distinct()
    shown = {name: null_to_blank(name) for name, _ in pairs} | {
        "patient_external_identifier": F.col("patient_external_identifier"),
        "patient_source_id": F.lit(SOURCE_ID), "source_id": F.lit(SOURCE_ID)}
    return rows.select(*[shown[c].alias(c) for c in columns], *keep)


def _flag(*cols: str) -> Column:
    """The presence flag as a number, like the other values."""
    return presence_flag(*cols).cast("tinyint")


def _visit_test_values(tests: DataFrame) -> DataFrame:
    """Per visit_tests row, what it contributes to a visit row."""
    return tests.select(
        "visitid", *_values(tests, VISIT_TEST_PAIRS),
        _flag("trial1incompletereason").alias("timed_walk_trial1_incomplete"),
        _flag("trial2incompletereason").alias("timed_walk_trial2_incomplete"),
        _flag("incompletereason", "incompletedetails").alias("pasat_incomplete"),
        _flag("sdmtincompletereason", "sdmtincompletedetails").alias("sdmt_incomplete"))


VISIT_TEST_DEFAULTS = {
    "timed_walk_trial1_incomplete": "0", "timed_walk_trial2_incomplete": "0",
    "pasat_incomplete": "0", "sdmt_incomplete": "0", "nhpt_nondominant_incomplete": "0"}


#: Visits whose rows one task joins. Large tables get as many partitions as that takes.
VISITS_IN_A_TASK = 50_000


#: Subjects whose rows one task joins, likewise.
SUBJECTS_IN_A_TASK = 50_000


def build_visits_feed(t: RegistryTables, role_collation: str | None = None) -> DataFrame:
    """Each cohort member's visits with scores, peg and walk tests, labs and five flags.

    A member without a visit yields one row with blank visit fields and all
    flags '0'. Members are joined to the narrow visit rows. These and the satellites are
    then shuffled once, by visit, and made distinct there. All their columns are shown, so
    the joined rows are distinct too and are not shuffled again. They become text at the end.
    """
    partitions = partitions_for(t.clinic_visits, VISITS_IN_A_TASK)

    def per_visit(rows: DataFrame) -> DataFrame:
        return rows.repartition(*partitions, "visitid").distinct()

    members = t.cohort_members.join(epic_suffixes(t.subject_aliases, role_collation), "subjectid", "left")
    # An inner join lets Spark split a subject with very many visits; a left join from the members would not.
    # Members are narrow and fit a hash table, so the visits need not be sorted for it.
    visits = (t.clinic_visits.select("visitid", "subjectid", *_values(t.clinic_visits, VISIT_PAIRS))
              .join(members.hint("shuffle_hash"), "subjectid").drop("subjectid"))
    pegs = t.peg_tests
    dominant = (role_rows(pegs, "handtested", "Dominant", role_collation)
                .select("visitid", F.col("trial1").alias("nhpt_dominant_time")))
    nondominant = (role_rows(pegs, "handtested", "Non-dominant", role_collation)
                   .select("visitid", F.col("trial1").alias("nhpt_nondominant_time"),
                           _flag("trial1incompletereason", "trial2incompletereason")
                           .alias("nhpt_nondominant_incomplete")))
    labs = t.lab_panels.select("visitid", *_values(t.lab_panels, list(zip(LAB_NAMES, LAB_COLUMNS))))
    found = per_visit(visits.where(F.col("visitid").isNotNull()))
    for satellite in (_visit_test_values(t.visit_tests), dominant, nondominant, labs):
        found = found.join(per_visit(satellite), "visitid", "left")
    # Rows without a visit id have no satellites and differ from all others.
    seen = t.clinic_visits.select("subjectid").distinct()
    others = (members.join(seen, "subjectid", "left_anti").select("patient_external_identifier")
              .unionByName(visits.where(F.col("visitid").isNull()), allowMissingColumns=True).distinct())
    rows = found.unionByName(others, allowMissingColumns=True)
    out = []
    for name in VISIT_COLUMNS:
        if name in ("patient_source_id", "source_id"):
            out.append(F.lit(SOURCE_ID).alias(name))
        elif name == "patient_external_identifier":
            out.append(F.col(name))
        elif name == "external_identifier":
            out.append(null_to_blank("visitid").alias(name))
        else:
            out.append(F.coalesce(as_text(SHOWN_AGAIN.get(name, name)), F.lit(VISIT_TEST_DEFAULTS.get(name, ""))).alias(name))
    return rows.select(out)


def _min_rendered(df: DataFrame, key: str, pairs: list[tuple[str, str]], alias: str) -> DataFrame:
    """Per key, the least row by its rendered columns in the given order, as one struct."""
    rendered = F.struct(*[null_to_blank(f"`{src}`").alias(name) for name, src in pairs])
    return df.groupBy(key).agg(F.min(rendered).alias(alias), F.count(F.lit(1)).alias(f"{alias}_n"))


def build_patients_feed(t: RegistryTables, distinct_relapses: bool = False) -> DataFrame:
    """One row per EPIC alias of cohort members, with a relapse count; subjects with no EPIC
    alias share one NULL group.

    The count equals what a flat left join of the member to its EPIC, MRI,
    personal-data, profile, relapse and MRN rows would count: the subject's
    relapses times the number of rows each other table contributes (at least
    one). It is computed per subject and summed per alias, so no fan-out is
    materialised. The shown attributes come from the group's least subject
    and, for it, the least rendered row of each table, which is the least
    combination in output order because the tables vary independently. The
    least subject is found from narrow rows, and its attributes are joined then.
    ``distinct_relapses`` counts each relapse once per subject instead.
    """
    aliases = t.subject_aliases
    partitions = partitions_for(t.cohort_members, SUBJECTS_IN_A_TASK)

    def by_subject(rows: DataFrame) -> DataFrame:
        return rows.repartition(*partitions, "subjectid")

    members = by_subject(t.cohort_members.select("subjectid")).distinct()
    epic = role_rows(aliases, "alias_type", "EPIC").select("subjectid", F.col("alias_term1").alias("term"))
    mri = _min_rendered(by_subject(role_rows(aliases, "alias_type", "MRI")), "subjectid",
                        [("mri_ms_id", "alias_term1")], "mri")
    mrn = _min_rendered(by_subject(role_rows(aliases, "alias_type", "MRN")), "subjectid",
                        [("patient_identifier", "alias_term1")], "mrn")
    phi = _min_rendered(by_subject(t.subject_phi), "subjectid", PHI_PAIRS, "phi")
    profile = _min_rendered(by_subject(t.subject_profile), "subjectid", PROFILE_PAIRS, "profile")
    relapse_counts = t.relapses.groupBy("subjectid").agg(
        (F.count_distinct("attackid") if distinct_relapses else F.count("attackid")).alias("rel_n"))

    per_subject = (members
                   .join(mri, "subjectid", "left").join(mrn, "subjectid", "left")
                   .join(phi, "subjectid", "left").join(profile, "subjectid", "left")
                   .join(by_subject(relapse_counts), "subjectid", "left"))
    fan = F.lit(1).cast("long")
    if not distinct_relapses:
        for part in ("mri_n", "mrn_n", "phi_n", "profile_n"):
            fan = fan * F.greatest(F.coalesce(F.col(part), F.lit(0)), F.lit(1))
    per_subject = per_subject.withColumn(
        "contrib", F.coalesce(F.col("rel_n"), F.lit(0)).cast("long") * fan)

    groups = per_subject.join(epic, "subjectid", "left")
    least = groups.groupBy("term").agg(F.sum("contrib").alias("relapse_count"), F.min("subjectid").alias("subjectid"))
    shown = by_subject(least).join(per_subject.select("subjectid", "mri", "mrn", "phi", "profile"), "subjectid", "left")

    def phi_col(name):
        return F.coalesce(F.col(f"phi.{name}"), F.lit(""))

    def profile_col(name):
        return F.coalesce(F.col(f"profile.{name}"), F.lit(""))

    values = {
        "external_identifier": id_suffix("term"),
        "mri_ms_id": F.coalesce(F.col("mri.mri_ms_id"), F.lit("")),
        "relapse_count_onset_to_year_5": F.col("relapse_count").cast("string"),
        "patient_identifier": F.coalesce(F.col("mrn.patient_identifier"), F.lit("")),
    }
    for name, _ in PHI_PAIRS:
        values[name] = phi_col(name)
    for name, _ in PROFILE_PAIRS:
        values[name] = profile_col(name)
    # Constants come last: with them among the columns, Spark would shuffle the rows once more to make them distinct.
    rows = shown.select([value.alias(c) for c, value in values.items()]).repartition(*partitions, *values).distinct()
    constants = {"source_id": SOURCE_ID, "smoking_start_age": "", "smoking_quit_age": ""}
    return rows.select([F.lit(constants[c]).alias(c) if c in constants else F.col(c) for c in PATIENT_COLUMNS])


def extract_feed(spark: SparkSession, root: str, feed: str, folder: str | None = None) -> DataFrame:
    """Build ``feed`` once, write it as CSV under ``folder``/csv and return the stored rows.

    The folder must be new; by default it is one in the session's output folder.
    """
    folder = folder or new_run_folder(spark, f"extract_{feed}")
    FEED_BUILDERS[feed](RegistryTables(spark, root)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    write_feed_csv(rows, f"{folder}/csv")
    return rows


def extract_attacks(spark: SparkSession, root: str) -> DataFrame:
    """The relapse feed of the tables under ``root``, also written as CSV."""
    return extract_feed(spark, root, "attacks")


def extract_treatments(spark: SparkSession, root: str) -> DataFrame:
    """The treatment feed of the tables under ``root``, also written as CSV."""
    return extract_feed(spark, root, "treatments")


def extract_visits(spark: SparkSession, root: str) -> DataFrame:
    """The visit feed of the tables under ``root``, also written as CSV."""
    return extract_feed(spark, root, "visits")


def extract_patients(spark: SparkSession, root: str) -> DataFrame:
    """The patient feed of the tables under ``root``, also written as CSV."""
    return extract_feed(spark, root, "patients")


def drop_childless_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visit feed without the placeholder rows of members who have no visit."""
    feed = build_visits_feed(RegistryTables(spark, root))
    return feed.where(F.col("external_identifier") != F.lit(""))


FEED_BUILDERS = {
    "patients": build_patients_feed,
    "visits": build_visits_feed,
    "attacks": build_attacks_feed,
    "treatments": build_treatments_feed,
}


def all_feeds(t: RegistryTables) -> dict[str, DataFrame]:
    """The four feeds by name, in load order (patients first)."""
    return {name: build(t) for name, build in FEED_BUILDERS.items()}
