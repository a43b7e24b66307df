"""Held-out accuracy of the models and tolerance checks of the estimates."""

import math
from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir
from regsync.plans import approx, feeds, models
from regsync.sources.tables import RegistryTables


def test_relapse_model_holdout_auc(spark):
    root = data_dir("sf0.01")
    scored = models.relapse_recovery_model(spark, root)
    labels = models.latest_relapse_versions(RegistryTables(spark, root)).select(
        "attackid", F.col("fullyrecovered").cast("double").alias("label"))
    hold = scored.join(labels, "attackid").where(F.col("label").isNotNull() & (F.col("attackid") % 5 == 0))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_recovered", labelCol="label").evaluate(hold)
    assert auc >= 0.65
    assert scored.count() == scored.select("attackid").distinct().count()


def test_sample_rate_per_course(spark):
    root = data_dir("sf0.01")
    feed = feeds.extract_visits(spark, root)
    sample = approx.stratified_feed_sample(spark, root)
    assert sample.subtract(feed).count() == 0
    n = dict(feed.groupBy("disease_course").count().collect())
    k = dict(sample.groupBy("disease_course").count().collect())
    for course, total in n.items():
        kept = k.get(course, 0)
        assert abs(kept - 0.01 * total) <= 3 * math.sqrt(0.0099 * total) + 1, course
    again = approx.stratified_feed_sample(spark, root)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, sample.collect()))


def test_estimates_within_tolerance(spark):
    root = data_dir("sf0.01")
    phi = RegistryTables(spark, root).subject_phi
    exact = {r[0]: r[1] for r in phi.groupBy("birthcountry").agg(F.count_distinct("subjectid")).collect()}
    for r in approx.approx_distinct_patients(spark, root).collect():
        assert abs(r.approx_subjects - exact[r.birthcountry]) <= 0.05 * exact[r.birthcountry]
    visits = RegistryTables(spark, root).clinic_visits
    counts = sorted((r[1] for r in visits.groupBy("subjectid").count().collect()), reverse=True)
    top = approx.approx_top_visit_subjects(spark, root).collect()
    assert len(top) == min(20, len(counts)) and top[0].approx_visits == counts[0]
