"""The patient feed and the search for child rows without a patient, over small hand-written tables."""

from regsync.plans import feeds, quality
from regsync.sources.tables import RegistryTables
from tables import write_tables

TABLES = {
    "cohort_members": [{"subjectid": 1}, {"subjectid": 2}, {"subjectid": 3}],
    # Subjects 1 and 2 share an alias; subject 3 has none.
    "subject_aliases": [{"subjectid": s, "alias_type": "EPIC", "alias_term1": "E00012345"} for s in (1, 2)],
    "subject_phi": [{"subjectid": 1, "lastname": "Zed"}, {"subjectid": 2, "lastname": "Abel"}, {"subjectid": 3}],
    "subject_profile": [],
    "relapses": [{"subjectid": 1, "attackid": 5}, {"subjectid": 2, "attackid": 6}, {"subjectid": 3, "attackid": 7}],
}


def test_large_cohorts_get_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "SUBJECTS_IN_A_TASK", 1, raising=False)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        feed = feeds.build_patients_feed(RegistryTables(spark, write_tables(spark, tmp_path, TABLES)))
        plan = feed._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.external_identifier or "", r.last_name, r.relapse_count_onset_to_year_5) for r in feed.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert found == [("", "", "1"), ("2345", "Zed", "2")]
    # Three members at one in a task take three partitions, for the joins and for the rows shown.
    assert "hashpartitioning(subjectid" in plan and ", 3), REPARTITION_BY_NUM" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(term" in line and "phi" in line]
    # The rows are made distinct where that shuffle put them.
    assert "REPARTITION_BY_NUM" in next(line for line in plan.splitlines() if "Exchange" in line)


def test_children_are_not_sorted_to_find_their_patient(spark):
    children = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)],
                                     "external_identifier string, patient_external_identifier string")
    found = quality.without_patient(children, spark.createDataFrame([("a",)], "__pid string"))
    assert sorted(r.external_identifier for r in found.collect()) == ["2", "3"]
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
