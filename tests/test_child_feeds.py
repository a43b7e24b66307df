"""The relapse and treatment feeds over small hand-written tables."""

from regsync.plans import feeds
from regsync.sources.tables import RegistryTables
from tables import write_tables

TABLES = {
    "cohort_members": [{"subjectid": s} for s in (1, 2, 3)],
    # Subjects 1 and 2 have the same last four characters; subject 3 has no alias.
    "subject_aliases": [{"subjectid": 1, "alias_type": "EPIC", "alias_term1": "E00012345"},
                        {"subjectid": 2, "alias_type": "EPIC", "alias_term1": "E99992345"}],
    # Relapse 5 is repeated, once with a blank for the missing side and once under a subject shown alike.
    "relapses": [{"attackid": 5, "subjectid": 1, "attackyr": 2001}, {"attackid": 5, "subjectid": 1, "attackyr": 2001, "onside": ""},
                 {"attackid": 5, "subjectid": 2, "attackyr": 2001}, {"attackid": 6, "subjectid": 3}, {"subjectid": 3, "on": 1},
                 {"attackid": 7, "subjectid": 4}],
    # Types 1 and 2 are shown alike, and type 9 is unknown.
    "treatment_types": [{"treatmenttypeid": 1, "treatmenttype": "A"}, {"treatmenttypeid": 2, "treatmenttype": "A", "class": ""}],
    "treatment_episodes": [{"treatmentid": 8, "subjectid": 1, "treatmenttypeid": 1}, {"treatmentid": 8, "subjectid": 2, "treatmenttypeid": 2},
                           {"treatmentid": 8, "subjectid": 2, "treatmenttypeid": 9, "enddate": "3/2001"}, {"subjectid": 4, "stoppedefficacy": 0}],
}


def rendered_below_the_top(feed):
    """Steps of the plan that make text of values, but for the last one."""
    plan = feed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [line for line in plan[1:] if "as string" in line]


def test_relapses_become_text_after_they_are_distinct(spark, tmp_path):
    feed = feeds.build_attacks_feed(RegistryTables(spark, write_tables(spark, tmp_path, TABLES)))
    found = [(r.external_identifier, r.patient_external_identifier, r.year, r.optic_neuritis, r.optic_neuritis_side) for r in feed.collect()]
    assert sorted(found) == [("", None, "", "1", ""), ("5", "2345", "2001", "", ""), ("6", None, "", "", "")]
    assert feed.columns == feeds.ATTACK_COLUMNS and not rendered_below_the_top(feed)


def test_treatments_become_text_after_they_are_distinct(spark, tmp_path):
    feed = feeds.build_treatments_feed(RegistryTables(spark, write_tables(spark, tmp_path, TABLES)))
    found = [(r.external_identifier, r.patient_external_identifier, r.name, r.category, r.end_date, r.treatment_stopped_due_to_efficacy)
             for r in feed.collect()]
    assert sorted(found) == [("", None, "", "", "", "0"), ("8", "2345", "", "", "3/2001", ""), ("8", "2345", "A", "", "", "")]
    assert feed.columns == feeds.TREATMENT_COLUMNS and not rendered_below_the_top(feed)
