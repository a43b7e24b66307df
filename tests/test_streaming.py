"""Streaming jobs: results independent of batch boundaries, restarts idempotent."""

import tempfile

import pytest

from compare import assert_same
from conftest import data_dir
from regsync import session
from regsync.streaming import jobs, tables
from regsync.streaming.tables import MERGE_AFTER, BatchLog, CurrentTable
from regsync.sources.schemas import SCHEMAS


def test_replayed_batch_is_not_applied_twice(spark):
    folder = tempfile.mkdtemp(prefix="state-")
    table = CurrentTable(spark, folder, SCHEMAS["cohort_members"], lambda rows: rows)
    batch = spark.createDataFrame([(1,), (2,)], "subjectid long")
    table.apply_batch(0, batch)
    table.apply_batch(0, batch)
    assert sorted(r.subjectid for r in table.read().collect()) == [1, 2]


def test_merged_parts_keep_the_current_rows(spark):
    schema = spark.createDataFrame([], "k int, v int").schema
    table = CurrentTable(spark, tempfile.mkdtemp(prefix="state-"), schema,
                         lambda rows: jobs.latest_rows(rows, ["k"], ["v"]))
    for batch in range(MERGE_AFTER + 3):
        table.apply_batch(batch, spark.createDataFrame([(batch % 3, batch), (7, -batch)], schema))
    assert len(table._parts()) == 3
    assert {r.k: r.v for r in table.read().collect()} == {0: 33, 1: 34, 2: 32, 7: 0}


def test_log_of_many_batches_has_few_parts(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER", 4)
    schema = spark.createDataFrame([], "k int").schema
    log = BatchLog(spark, tempfile.mkdtemp(prefix="log-"), schema)
    assert log.read().count() == 0
    for batch in range(50):
        for _ in range(1 + batch % 2):  # every other batch is replayed
            log.append(batch, spark.createDataFrame([(batch,), (batch % 5,)], schema).coalesce(1))
    assert [held for _, held in log._parts()] == [1, 1, 16, 16, 16]
    assert sorted(r.k for r in log.read().collect()) == sorted([*range(50), *(b % 5 for b in range(50))])


def test_relapse_stream_over_many_files_equals_one_batch(spark):
    root = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    rel = spark.read.parquet(f"{root}/relapses.parquet")
    rel.repartition(5).write.parquet(f"{landing}/relapses")
    many = jobs.stream_relapse_upsert(spark, landing)
    one = jobs.stream_relapse_upsert(spark, root)
    assert_same(many.collect(), one.collect(), "relapses")


def test_restart_resumes_without_repeating(spark):
    root = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    visits = spark.read.parquet(f"{root}/clinic_visits.parquet")
    parts = visits.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.parquet(f"{landing}/clinic_visits")
    work = tempfile.mkdtemp(prefix="work-")
    first = jobs.stream_visit_counts(spark, landing, work)
    parts[1].write.mode("append").parquet(f"{landing}/clinic_visits")
    again = jobs.stream_visit_counts(spark, landing, work)
    whole = jobs.stream_visit_counts(spark, root)
    assert_same(again.collect(), whole.collect(), "restart")
    assert first.count() <= again.count()


@pytest.mark.parametrize("job", ["incremental_upsert", "stream_partner_patients", "stream_relapse_upsert", "late_visit_entries", "stream_visit_counts"])
def test_stream_runs_on_a_cluster_that_names_only_a_checkpoint_folder(spark, monkeypatch, job):
    root, outputs = data_dir("sf0.001"), spark.conf.get(session.OUTPUT_DIR_CONF)
    expected = getattr(jobs, job)(spark, root, tempfile.mkdtemp(prefix="work-")).collect()
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    spark.conf.unset(session.OUTPUT_DIR_CONF)
    try:
        found = getattr(jobs, job)(spark, root).collect()
    finally:
        spark.conf.set(session.OUTPUT_DIR_CONF, outputs)
    assert found and sorted(map(str, found)) == sorted(map(str, expected))
