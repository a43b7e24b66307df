"""Models trained on the registry tables."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir
from regsync.plans import models
from regsync.sources.schemas import SCHEMAS, SYMPTOM_COLUMNS
from tables import write_tables


def test_relapses_are_scored_in_a_session_that_has_observed_a_write(spark, tmp_path):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).write.parquet(f"{tmp_path}/rows")
    assert seen.get["rows"] == 3
    scores = models.relapse_recovery_model(spark, data_dir("sf0.001")).collect()
    assert scores and all(0 <= r.p_recovered <= 1 for r in scores)


def test_courses_are_learnt_from_stored_features(spark, tmp_path):
    numbers = [f.name for f in SCHEMAS["visit_tests"] if f.dataType.typeName() in ("integer", "decimal")]
    root = write_tables(spark, tmp_path, {
        "clinic_visits": [{"visitid": i, "ageatexam": 30 + i, "diseaseduration": i, "msss": i % 9, "diseasecourse": course,
                           **{c: i % 2 for c in SYMPTOM_COLUMNS}} for i, course in enumerate(["RR", "SP", None] * 5)],
        "visit_tests": [{"visitid": i, **{c: i % 3 for c in numbers}} for i in range(15)]})
    found = models.disease_course_classifier(spark, root)
    assert sorted(r.visitid for r in found.collect()) == [2, 5, 8, 11, 14]
    assert all("/disease_course_classifier/" in name for name in found.inputFiles())
