"""Models trained on the registry with Spark MLlib, distributed end to end.

- relapse recovery: logistic regression on the systems affected, steroid
  use, timing and age at the relapse; every relapse gets a probability;
- disease course: multinomial logistic regression that assigns a course to
  visits recorded without one, from scores, symptoms, age and duration;
- EDSS trajectories: a least-squares line per subject, fitted from sums
  gathered by one grouped aggregation, shrunk towards the population slope
  when a subject has few scored visits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.plans.clinical import normalised_course, scored_visits
from regsync.session import new_run_folder
from regsync.sources.schemas import SYMPTOM_COLUMNS
from regsync.sources.tables import RegistryTables

HOLDOUT_MODULUS = 5
RELAPSE_SYSTEMS = ["on", "cer", "ltm", "cog", "bs", "sc", "lts", "unk"]


def latest_relapse_versions(t: RegistryTables) -> DataFrame:
    """Each attack's row with the greatest entry time (rows tied on it are copies)."""
    rel = t.relapses
    cols = [c for c in rel.columns if c not in ("attackid", "entered_at")]
    latest = rel.groupBy("attackid").agg(F.max(F.struct("entered_at", *cols)).alias("r"))
    return latest.select("attackid", *[F.col(f"r.{c}").alias(c) for c in cols + ["entered_at"]])


def relapse_features(t: RegistryTables) -> DataFrame:
    rel = latest_relapse_versions(t)
    dob = t.subject_phi.groupBy("subjectid").agg(F.min("dob").alias("dob"))
    df = rel.join(dob, "subjectid", "left")
    n_systems = sum(F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in RELAPSE_SYSTEMS)
    return df.select(
        "attackid", F.col("fullyrecovered").cast("double").alias("label"),
        *[F.col(f"`{c}`").cast("double").alias(f"f_{c}") for c in RELAPSE_SYSTEMS],
        F.col("steroids").cast("double").alias("f_steroids"),
        n_systems.cast("double").alias("f_systems"),
        (F.col("attackyr") - F.year("dob")).cast("double").alias("f_age"),
        F.col("attackyr").cast("double").alias("f_year"),
        F.upper(F.substring(F.trim("onside"), 1, 1)).isin("B").cast("double").alias("f_bilateral"))


def _classifier_pipeline(features: list[str], label_col: str, family: str) -> Pipeline:
    imputed = [f"{c}_i" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label_col, family=family,
                           maxIter=100, regParam=0.01),
    ])


def _fitted(pipeline: Pipeline, train: DataFrame, folder: str) -> PipelineModel:
    """The pipeline fitted on ``train``, written to ``folder`` and read back.

    A classifier for two classes keeps a summary of its training that refers to the session,
    which cannot always be sent to tasks. The stored model has no summary.
    """
    pipeline.fit(train).save(folder)
    return PipelineModel.load(folder)


def relapse_recovery_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each relapse fully recovers; attacks with id % 5 = 0 are held out."""
    data = relapse_features(RegistryTables(spark, root))
    features = [c for c in data.columns if c.startswith("f_")]
    train = data.where(F.col("label").isNotNull() & (F.col("attackid") % HOLDOUT_MODULUS != 0))
    folder = new_run_folder(spark, "relapse_recovery_model")
    model = _fitted(_classifier_pipeline(features, "label", "binomial"), train, f"{folder}/model")
    scored = model.transform(data)
    return scored.select("attackid", vector_to_array("probability")[1].alias("p_recovered"))


def visit_features(t: RegistryTables) -> DataFrame:
    tests = t.visit_tests.groupBy("visitid").agg(
        F.max("actualedss").cast("double").alias("f_edss"),
        *[F.max(c).cast("double").alias(f"f_{c}") for c in
          ("visual", "brainstem", "pyramidal", "cerebellar", "sensory", "bowel", "mental",
           "totalscore", "score")],
        F.max("walk_trial1").cast("double").alias("f_walk1"))
    visits = t.clinic_visits.select(
        "visitid", "diseasecourse", F.col("ageatexam").cast("double").alias("f_age"),
        F.col("diseaseduration").cast("double").alias("f_duration"),
        F.col("msss").cast("double").alias("f_msss"),
        *[F.col(c).cast("double").alias(f"f_{c}") for c in SYMPTOM_COLUMNS]).distinct()
    return visits.join(tests, "visitid", "left")


def disease_course_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A predicted course (and its probability) for every visit recorded without one.

    Courses are normalised (trimmed, upper-cased, long names mapped to their
    abbreviations) before training.
    """
    data = visit_features(RegistryTables(spark, root))
    course = normalised_course("diseasecourse")
    course = F.when(course == "RELAPSING-REMITTING", F.lit("RR")).otherwise(course)
    # Training reads the features many times over, so they are joined once and stored.
    folder = new_run_folder(spark, "disease_course_classifier")
    path = f"{folder}/features"
    data.withColumn("course", course).write.parquet(path)
    data = spark.read.parquet(path)
    features = [c for c in data.columns if c.startswith("f_")]
    known = data.where(F.col("course") != "UNKNOWN")
    indexer = StringIndexer(inputCol="course", outputCol="label").fit(known)
    model = _fitted(_classifier_pipeline(features, "label", "multinomial"), indexer.transform(known), f"{folder}/model")
    unknown = data.where(F.col("course") == "UNKNOWN")
    scored = model.transform(unknown)
    labels = F.array(*[F.lit(x) for x in indexer.labels])
    return scored.select(
        "visitid", F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_course"),
        F.array_max(vector_to_array("probability")).alias("probability"))


def edss_trajectory_model(spark: SparkSession, root: str, horizon_years: float = 1.0,
                          prior_weight: float = 2.0) -> DataFrame:
    """Per-subject EDSS lines over years since first scored visit, with a forecast.

    Slope = (Sxy + w * population_slope * Sxx_prior) / (Sxx + w * Sxx_prior)
    shrinks short histories towards the population slope; the forecast is
    the fitted line ``horizon_years`` after the last visit, clipped to 0-10.
    """
    scored = scored_visits(RegistryTables(spark, root)).withColumn("y", F.col("edss").cast("double"))
    first = scored.groupBy("subjectid").agg(F.min("examdate").alias("d0"))
    pts = scored.join(first, "subjectid").withColumn(
        "x", F.datediff("examdate", "d0") / F.lit(365.25))
    sums = pts.groupBy("subjectid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("examdate").alias("last_date"), F.max("x").alias("last_x"))
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    pop = sums.agg(F.try_divide(F.sum(cxy), F.sum(cxx)).alias("pop_slope"),
                   F.try_divide(F.sum(cxx), F.sum("n")).alias("unit_sxx"))
    pop_row = pop.collect()[0]
    pop_slope = float(pop_row["pop_slope"] or 0.0)
    unit = float(pop_row["unit_sxx"] or 1.0)
    w = F.lit(prior_weight * unit)
    slope = (cxy + w * F.lit(pop_slope)) / (cxx + w)
    mean_x = F.col("sx") / F.col("n")
    mean_y = F.col("sy") / F.col("n")
    intercept = mean_y - slope * mean_x
    forecast = intercept + slope * (F.col("last_x") + F.lit(horizon_years))
    return sums.select(
        "subjectid", F.col("n").cast("long").alias("scored_visits"), "last_date",
        slope.alias("slope_per_year"), intercept.alias("intercept"),
        F.least(F.lit(10.0), F.greatest(F.lit(0.0), forecast)).alias("forecast_edss"),
        F.date_add("last_date", int(round(horizon_years * 365.25))).alias("forecast_date"))
