"""Each job against SQL that states what it returns, over whole tables."""

import pytest

from compare import assert_same, duck
from conftest import data_dir
from regsync.plans import clinical, feeds, quality, treatments
from regsync.plans.sql import statement
from regsync.streaming import jobs as streaming

CASES = [
    ("attacks_feed", feeds.extract_attacks),
    ("treatments_feed", feeds.extract_treatments),
    ("patients_feed", feeds.extract_patients),
    ("relapse_rate", clinical.annualized_relapse_rate),
    ("edss_change", clinical.edss_progression),
    ("visit_gaps", clinical.visit_intervals),
    ("latest_visit", clinical.latest_visit_per_subject),
    ("course_summary", clinical.cohort_course_summary),
    ("relapse_counts", clinical.relapse_counts_distinct),
    ("relapse_calendar", clinical.relapse_counts_by_year),
    ("cohort_coverage", clinical.cohort_coverage),
    ("nearest_relapse", clinical.visit_nearest_relapse),
    ("changed_subjects", clinical.changed_subjects_since),
    ("type_usage", treatments.treatment_type_usage),
    ("treatment_repair", treatments.treatment_date_repair),
    ("relapse_versions", quality.conflicting_relapse_versions),
    ("alias_collisions", quality.alias_collisions),
    ("lenient_numbers", quality.lenient_number_coercion),
    ("alias_crosswalk", quality.patient_alias_crosswalk),
    ("late_visits", streaming.late_visit_entries),
    ("monthly_intake", streaming.stream_visit_counts),
    ("current_relapses", streaming.stream_relapse_upsert),
    ("implausible", quality.implausible_measurements),
    ("lab_results", clinical.lab_completeness),
    ("birth_dates", quality.short_date_parse_job),
    ("partner_state", streaming.stream_partner_patients),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, sql_name, job):
    root = data_dir(scale)
    got = job(spark, root).collect()
    expected = duck(root).execute(statement(sql_name)).fetchall()
    assert_same(got, expected, f"{sql_name}@{scale}")
