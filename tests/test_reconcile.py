"""Comparing stored registry records with the sources, on made-up records with results stated by hand."""

import json

import pytest

from regsync.functions.payloads import json_member_text, json_members, same_json_key
from regsync.plans import  treatments
from regsync.sources.tables import RegistryTables
from tables import write_tables

RECORDS = "record_id long, collection string, source_id string, external_identifier string, body string"


def test_bodies_compare_as_json(spark):
    same = ['{"a":6,"b":null}', ' { "b" : null, "a":6 }'], ['{"a":"6","b":null}'], ['{"a":6}'], ["no json"], ['{"a":1,"a":1}']
    rows = [(text, n) for n, texts in enumerate(same) for text in texts]
    found = spark.createDataFrame(rows, "body string, n int").withColumn("same", same_json_key("body")).collect()
    assert all((x.same == y.same) == (x.n == y.n) for x in found for y in found)
    members = spark.createDataFrame([('{"a":"6","b":{"c":1}}',), ("[1]",), ("",)], "body string").select(json_members("body")).collect()
    assert [row[0] for row in members] == [{"a": '"6"', "b": '{"c":1}'}, {}, {}]


def test_member_text_takes_strings_and_numbers(spark):
    bodies = ['{"id":" 6"}', '{"id":6}', '{"id":null}', '{"id":true}', '{"id":["6"]}', '{"x":{"id":6}}', "6", "{"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(json_member_text("body", "id")).collect()
    assert [row[0] for row in rows] == [" 6", "6", None, None, None, None, None, None]


@pytest.fixture
def one_relapse(spark, tmp_path):
    """Tables of one cohort member with an alias and one relapse; all else is empty."""
    tables = {name: [] for name in ("subject_phi", "subject_profile", "clinic_visits", "visit_tests", "peg_tests", "lab_panels",
                                    "treatment_episodes", "treatment_types", "partner_subject_feed", "partner_visit_feed",
                                    "partner_treatment_feed")}
    return write_tables(spark, tmp_path, tables | {
        "cohort_members": [{"subjectid": 1}],
        "subject_aliases": [{"subjectid": 1, "alias_type": "EPIC", "alias_term1": "E00000042"}],
        "relapses": [{"attackid": 5, "subjectid": 1, "attackyr": 2010}],
        "partner_attack_feed": [{"file_name": "a.csv", "line_no": n, "external_identifier": i, "patient_external_identifier": "9",
                                 "patient_source_id": "2", "source_id": "2"} for n, i in ((2, "070"), (3, "070"), (4, ""))],
        "registry_targets": [{"record_id": n, "collection": "attacks", "source_id": s, "external_identifier": i, "body": "{}"}
                             for n, (s, i) in enumerate((("8", "5"), ("8", "05"), ("8", "6"), ("2", "070"), ("2", "70")))]})


def test_survival_curve_with_ties_and_censoring(spark, tmp_path):
    # Days from start to relapse, or to the end without one: 10 twice, 10 censored, 20 censored, 30.
    ends = {1: "2010-12-31", 2: "2010-12-31", 3: "2010-01-11", 4: "2010-01-21", 5: "2010-12-31"}
    relapse = {1: (1, 11), 2: (1, 11), 4: (1, 1), 5: (1, 31)}  # a relapse on the first day doesn't count
    root = write_tables(spark, tmp_path, {
        "treatment_episodes": [{"treatmentid": i, "subjectid": i, "treatmenttypeid": 1 + i % 2, "startdate": "2010-01-01", "enddate": end}
                               for i, end in ends.items()] + [
            {"treatmentid": 6, "subjectid": 6, "treatmenttypeid": 9, "startdate": "2010-01-01", "enddate": "2010-01-02"}],
        "treatment_types": [{"treatmenttypeid": 1, "class": "DMT "}, {"treatmenttypeid": 2, "class": "DMT"}],
        "relapses": [{"attackid": i, "subjectid": i, "attackyr": 2010, "attackmo": month, "attackdy": day}
                     for i, (month, day) in relapse.items()]})
    found = treatments.build_relapse_free_survival(RegistryTables(spark, root)).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [("DMT", 10, 5, 2), ("DMT", 30, 1, 1)]
    assert [r.relapse_free for r in found] == pytest.approx([0.6, 0.0])
