"""The visit feed over small hand-written tables."""

import datetime

from regsync.plans import feeds
from regsync.sources.tables import RegistryTables
from tables import write_tables

TABLES = {
    "cohort_members": [{"subjectid": 1}, {"subjectid": 2}],
    "subject_aliases": [{"subjectid": 1, "alias_type": "EPIC", "alias_term1": "E00012345"}],
    # Subject 3 is not in the cohort, and subject 2 has no visit.
    "clinic_visits": [{"visitid": 10, "subjectid": 1, "examdate": datetime.date(2020, 5, 1), "diseasecourse": "RR"},
                      {"visitid": 11, "subjectid": 1, "examdate": datetime.date(2021, 5, 1)},
                      {"visitid": 30, "subjectid": 3}],
    "visit_tests": [],
    # The first hand's row is repeated and counts once; two different rows give two feed rows.
    "peg_tests": [{"visitid": 10, "handtested": "Dominant", "trial1": 20.5}] * 2
                 + [{"visitid": 11, "handtested": "Dominant", "trial1": 21.0}, {"visitid": 11, "handtested": "Dominant", "trial1": 22.0}],
    "lab_panels": [{"visitid": 10, "b12": "normal"}],
}


def test_members_with_and_without_visits(spark, tmp_path):
    root = write_tables(spark, tmp_path, TABLES)
    found = sorted((r.external_identifier, r.date, r.disease_course, r.nhpt_dominant_time)
                   for r in feeds.extract_visits(spark, root).collect())
    assert found == [("", "", "", ""), ("10", "2020-05-01", "RR", "20.5"),
                     ("11", "2021-05-01", "", "21.0"), ("11", "2021-05-01", "", "22.0")]


def test_feed_is_shuffled_by_visit_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "VISITS_IN_A_TASK", 1)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        feed = feeds.build_visits_feed(RegistryTables(spark, write_tables(spark, tmp_path, TABLES)))
        plan = feed._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.external_identifier for r in feed.collect()) == ["", "10", "11", "11"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    # Three visits at one in a task take three partitions, and no shuffle carries the joined rows.
    assert "hashpartitioning(visitid" in plan and ", 3), REPARTITION_BY_NUM" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "serum_b12" in line]


def test_tests_are_shuffled_without_repeated_values(spark, tmp_path):
    tests = [{"visitid": 10, "trial1afo": 1, "trial2incompletereason": ""}, {"visitid": 11, "incompletedetails": "tired"}]
    feed = feeds.build_visits_feed(RegistryTables(spark, write_tables(spark, tmp_path, TABLES | {"visit_tests": tests})))
    shown = feed.select("external_identifier", "timed_walk_trial1_ankle_foot_orthotic_used", "timed_walk_trial2_ankle_foot_orthotic_used",
                        "timed_walk_trial1_incomplete", "timed_walk_trial2_incomplete", "pasat_incomplete").distinct()
    assert sorted(map(tuple, shown.collect())) == [("", "", "", "0", "0", "0"), ("10", "1", "1", "0", "1", "0"), ("11", "", "", "0", "0", "1")]
    plan = feed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "trial1afo" in line and "timed_walk_trial2_ankle" in line]


def test_visits_are_not_sorted_to_find_their_member(spark, tmp_path):
    feed = feeds.build_visits_feed(RegistryTables(spark, write_tables(spark, tmp_path, TABLES)))
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert any("ShuffledHashJoin [subjectid" in line and "Inner" in line for line in plan.splitlines())
