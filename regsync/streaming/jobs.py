"""Structured Streaming jobs: apply rows as they land, restartably.

Each job reads a landing location as a file stream (a folder, or a glob for
a single file), processes every micro-batch with ``foreachBatch`` and commits
its tables per batch id (see :mod:`regsync.streaming.tables`). The stream's
checkpoint records which files were read in which batch, so a restart neither
loses nor repeats a batch. Final results do not depend on batch boundaries:
state merges keep the latest version by an explicit order, never by arrival.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StructField, StructType)

from regsync.functions.dates import partial_date_end, partial_date_start
from regsync.functions.numbers import lenient_float
from regsync.functions.text import sentinel_recode
from regsync.plans import feeds
from regsync.session import OUTPUT_DIR_CONF, new_run_folder, state_root
from regsync.sources.schemas import SCHEMAS
from regsync.sources.tables import read_table, table_path
from regsync.streaming.tables import BatchLog, CurrentTable

GENETICS = ["gb_of_c_stat3", "gb_of_c_cd40", "gb_of_a_eps15l1"]
LATE_AFTER_DAYS = 365


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and tables."""
    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"


def landing_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``source`` with the declared schema of ``table``.

    A micro-batch takes all files that have landed, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def table_source(spark: SparkSession, root: str, table: str) -> str:
    """A stream source naming the files of ``table`` under ``root``."""
    path = table_path(spark, root, table)
    return path if path.endswith("/") or not path.endswith(".parquet") else f"{path}*"


def run_stream(stream: DataFrame, handler, run: StreamRun) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _run_for(spark: SparkSession, job: str, root: str, work_dir: str | None) -> StreamRun:
    """The job's folder for the source ``root``, where the next run goes on.

    It lies in the session's output folder. A session that names none starts anew, in a
    folder that all executors share.
    """
    if work_dir is None and spark.conf.get(OUTPUT_DIR_CONF, None):
        work_dir = f"{state_root(spark)}/{job}/source={hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    return StreamRun(work_dir or new_run_folder(spark, job))


# Current relapse table.

def latest_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key, the row greatest by ``order`` and then by all other columns."""
    rest = [c for c in rows.columns if c not in key and c not in order]
    best = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("__r"))
    return best.select(*key, *[F.col(f"__r.`{c}`").alias(c) for c in order + rest]).select(*rows.columns)


def stream_relapse_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Keep a current relapse table from entered relapse rows; later corrections win."""
    run = _run_for(spark, "stream_relapse_upsert", root, work_dir)
    current = CurrentTable(spark, run.table("current"), SCHEMAS["relapses"],
                           lambda rows: latest_rows(rows, ["attackid"], ["entered_at"]))
    run_stream(landing_stream(spark, table_source(spark, root, "relapses"), "relapses"),
               lambda batch, batch_id: current.apply_batch(batch_id, batch), run)
    return current.read()


# Partner patient deliveries.

def clean_partner_lines(lines: DataFrame) -> DataFrame:
    """Partner lines with handedness U blanked and genetics read as numbers."""
    return lines.select(
        "source_id", "external_identifier", "first_name", "last_name", "dob", "gender",
        sentinel_recode("handedness", "U", "").alias("handedness"),
        *[lenient_float(g).alias(g) for g in GENETICS], "mri_ms_id", "file_name", "line_no")


def stream_partner_patients(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Apply partner deliveries as they arrive, keeping each patient's latest line."""
    run = _run_for(spark, "stream_partner_patients", root, work_dir)
    raw_schema = SCHEMAS["partner_subject_feed"]
    clean_schema = clean_partner_lines(spark.createDataFrame([], raw_schema)).schema
    current = CurrentTable(spark, run.table("patients"), clean_schema, lambda rows: latest_rows(
        rows, ["source_id", "external_identifier"], ["file_name", "line_no"]))
    quarantine = BatchLog(spark, run.table("quarantine"), raw_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyless = F.col("external_identifier").isNull() | (F.trim("external_identifier") == "")
        quarantine.append(batch_id, batch.where(keyless))
        current.apply_batch(batch_id, clean_partner_lines(batch.where(~keyless)))

    stream = landing_stream(spark, table_source(spark, root, "partner_subject_feed"), "partner_subject_feed")
    run_stream(stream, handle, run)
    return current.read()


# Incremental treatment upsert.

def repaired_treatment_rows(episodes: DataFrame, types: DataFrame, aliases: DataFrame) -> DataFrame:
    """Treatment feed rows (dates repaired) of some episodes, with each row's entry time."""
    rows = feeds.treatment_feed_rows(episodes, types, aliases, keep=("entered_at",))
    return (rows.withColumn("start_date", partial_date_start("start_date"))
            .withColumn("end_date", partial_date_end("end_date")))


def incremental_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Upsert treatment feed rows into the keyed treatments target as episodes land.

    Per key the target keeps the row from the latest entry time; among rows
    entered together, the greatest patient identifier (NULL least).
    """
    run = _run_for(spark, "incremental_upsert", root, work_dir)
    types = read_table(spark, root, "treatment_types")
    aliases = read_table(spark, root, "subject_aliases")
    empty = repaired_treatment_rows(spark.createDataFrame([], SCHEMAS["treatment_episodes"]), types, aliases)
    target = CurrentTable(spark, run.table("treatments"), empty.schema, lambda rows: latest_rows(
        rows, ["source_id", "external_identifier"], ["entered_at", "patient_external_identifier"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        target.apply_batch(batch_id, repaired_treatment_rows(batch, types, aliases))

    stream = landing_stream(spark, table_source(spark, root, "treatment_episodes"), "treatment_episodes")
    run_stream(stream, handle, run)
    return target.read().select(*feeds.TREATMENT_COLUMNS)


# Late visit entries.

def late_rows(visits: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    lag = F.datediff(F.to_date("entered_at"), F.col("examdate"))
    return (visits.where(F.col("examdate").isNotNull())
            .select("visitid", "subjectid", "examdate", "entered_at", lag.cast("int").alias("lag_days"))
            .where(F.col("lag_days") > after_days))


def late_visit_entries(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Visits keyed in more than a year after the exam, routed to a late-data table."""
    run = _run_for(spark, "late_visit_entries", root, work_dir)
    empty = late_rows(spark.createDataFrame([], SCHEMAS["clinic_visits"]))
    late = BatchLog(spark, run.table("late_visits"), empty.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        late.append(batch_id, late_rows(batch).distinct())

    run_stream(landing_stream(spark, table_source(spark, root, "clinic_visits"), "clinic_visits"), handle, run)
    return late.read().distinct()


# Monthly visit intake.

MONTH_PAIRS = StructType([StructField("month", DateType()), StructField("visitid", LongType()),
                          StructField("subjectid", LongType())])


def stream_visit_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Visits and subjects entered per calendar month, from the visit stream.

    Each batch adds its distinct (month, visit, subject) triples; counts are
    exact distinct counts over all batches, so repeats across batches count once.
    """
    run = _run_for(spark, "stream_visit_counts", root, work_dir)
    seen = BatchLog(spark, run.table("month_visits"), MONTH_PAIRS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(F.to_date("entered_at"), "month")
        seen.append(batch_id, batch.select(month.alias("month"), "visitid", "subjectid").distinct())

    run_stream(landing_stream(spark, table_source(spark, root, "clinic_visits"), "clinic_visits"), handle, run)
    return seen.read().groupBy("month").agg(
        F.count_distinct("visitid").cast("long").alias("visits"),
        F.count_distinct("subjectid").cast("long").alias("subjects"))
