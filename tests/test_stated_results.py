"""Jobs over small hand-written tables, with the rows that they must return."""

from datetime import date, datetime

import pytest

from regsync.operators.storage import STATE_SCHEMA, TargetStore
from regsync.plans import clinical, models, treatments
from tables import write_tables


def scored(subject, *days):
    """Visits and tests of one subject from (date, EDSS) pairs."""
    visits = [{"visitid": 100 * subject + i, "subjectid": subject, "examdate": d} for i, (d, _) in enumerate(days)]
    return visits, [{"visitid": v["visitid"], "actualedss": e} for v, (_, e) in zip(visits, days)]


def test_progression_must_last_until_it_is_confirmed(spark, tmp_path):
    recovered = scored(1, (date(2010, 1, 1), 2.0), (date(2010, 6, 1), 3.5), (date(2011, 1, 1), 2.0), (date(2019, 1, 1), 3.5))
    lasting = scored(2, (date(2010, 1, 1), 2.0), (date(2010, 2, 1), 3.0), (date(2010, 3, 1), 2.5), (date(2010, 6, 1), 3.0),
                     (date(2010, 7, 1), 3.5), (date(2010, 12, 1), 4.0), (date(2011, 12, 1), 2.0))
    root = write_tables(spark, tmp_path, {"clinic_visits": recovered[0] + lasting[0], "visit_tests": recovered[1] + lasting[1]})
    assert [tuple(r) for r in clinical.confirmed_disability_progression(spark, root).collect()] == [
        (2, date(2010, 1, 1), 2.0, date(2010, 6, 1), 3.0, date(2010, 12, 1), 4.0)]


def test_relapse_free_interval(spark, tmp_path):
    days = {1: [date(2010, 1, 1), date(2012, 1, 1)], 2: [date(2010, 1, 1), date(2010, 1, 31)], 3: [date(2010, 1, 1)], 4: [None]}
    relapses = [(1, 2010, 1, 1), (1, 2011, 3, None), (1, 2011, 2, 5), (2, 2010, 2, 1), (3, 2010, 1, 1), (1, 2010, 13, 1)]
    root = write_tables(spark, tmp_path, {
        "clinic_visits": [{"visitid": 10 * s + i, "subjectid": s, "examdate": d} for s in days for i, d in enumerate(days[s])],
        "relapses": [{"attackid": i, "subjectid": s, "attackyr": y, "attackmo": m, "attackdy": d,
                      "entered_at": datetime(2020, 1, 1)} for i, (s, y, m, d) in enumerate(relapses)]})
    found = {r.subjectid: (r.end_date, r.days, r.relapsed) for r in clinical.relapse_free_interval(spark, root).collect()}
    assert found == {1: (date(2011, 2, 5), 400, True), 2: (date(2010, 1, 31), 30, False), 3: (date(2010, 1, 1), 0, False)}


def episodes(*rows):
    return {"treatment_episodes": [{"treatmentid": i, "subjectid": 1, "treatmenttypeid": kind, "startdate": start, "enddate": end}
                                   for i, (kind, start, end) in enumerate(rows)]}


def test_gaps_between_episodes_of_one_type(spark, tmp_path):
    root = write_tables(spark, tmp_path, episodes(
        (5, "2014-01-01", "2015-03-31"), (5, "2014-02-01", "2014-03-01"), (5, "2015-08-01", "2015-12-31"),
        (5, "2016-03-31", "2016-04-01"), (6, "2010-01-01", "2010-01-02"), (None, "2001-01-01", "2001-01-02"), (None, "2005-01-01", None)))
    found = treatments.treatment_adherence_gaps(spark, root).collect()
    assert [tuple(r) for r in found] == [(1, 5, date(2015, 4, 1), date(2015, 7, 31), 122)]


def test_invalid_dates_are_set_aside(spark, tmp_path):
    root = write_tables(spark, tmp_path, episodes(
        (1, "2015-02-28", None), (1, "0000-00-00", "2015"), (1, "2015-03-04 00:00:00", "2/2015"), (1, "2015-13-01", ""), (1, "0000-01-01", " ")))
    found = treatments.quarantine_treatment_dates(spark, root, f"{root}/out")
    assert sorted((r.treatmentid, r.problem) for r in found.collect()) == [
        (1, "bad_end"), (1, "bad_start"), (2, "end_before_start"), (3, "bad_start"), (4, "bad_start")]
    assert [r.treatmentid for r in spark.read.parquet(f"{root}/out/clean").collect()] == [0]


def test_trajectory_of_single_visits_is_flat(spark, tmp_path):
    visits, tests = scored(1, (date(2010, 1, 1), 2.0))
    root = write_tables(spark, tmp_path, {"clinic_visits": visits, "visit_tests": tests})
    found = models.edss_trajectory_model(spark, root).collect()
    assert [(r.slope_per_year, r.forecast_edss) for r in found] == [(0.0, 2.0)]


def test_second_commit_from_one_version_fails(spark, tmp_path):
    store = TargetStore(spark, f"{tmp_path}/targets")
    state = spark.createDataFrame([("2", "a", "{}")], STATE_SCHEMA)
    store.commit("visits", state, 0)
    with pytest.raises(FileExistsError):
        store.commit("visits", state.limit(0), 0)
    assert store.read("visits").count() == 1 and store.latest("visits")[0] == 1
