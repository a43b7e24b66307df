"""Loading feeds into the registry targets, insert-first or update-first.

Insert-first loaders send the four extract feeds: each row is inserted and,
unless created, updated. Update-first loaders send a partner study's rows:
each row is updated and, on 422, inserted; they route rows to source 2 or 6
by patient number and keep thin and full logs.

Every loader turns its feed into requests (key, insert body, update body and
an explicit order), decides the batch against the target's current version
(see :mod:`regsync.operators.upsert`), stores the outcomes once, and derives
the new target version, the call transcript and the logs from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regsync.functions.dates import partial_date_end, partial_date_start
from regsync.functions.numbers import lenient_float, lenient_int
from regsync.functions.payloads import json_envelope, row_to_json
from regsync.functions.text import sentinel_recode
from regsync.operators import audit
from regsync.operators.relational import partitions_for
from regsync.operators.storage import TargetStore, write_rows
from regsync.operators.upsert import INSERT_FIRST, UPDATE_FIRST, decide_upsert, next_state, store_outcomes
from regsync.plans import feeds
from regsync.session import new_run_folder, state_root
from regsync.sources.tables import RegistryTables, read_table

ROUTING_THRESHOLD = 2100
LOW_SOURCE, HIGH_SOURCE = 2, 6
VISIT_INSERT_SOURCE = 6

# Fields of the insert-first visit insert body, in order (source ids are numbers).
VISIT_INSERT_FIELDS = [
    "external_identifier", "patient_external_identifier", "patient_source_id", "source_id",
    "date", "age_at_visit", "msss", "edss", "fssc_visual", "fssc_brainstem", "fssc_pyramidal",
    "fssc_cerebellar", "fssc_sensory", "fssc_bowel", "fssc_mental", "pasat_score",
    "nhpt_dominant_time", "nhpt_nondominant_time", "timed_walk_trial1_time",
    "timed_walk_trial2_time", "disease_course", "disease_duration"]

# Fields of the update-first visit body, in order: ids and source ids are numbers.
VISIT_UPLOAD_FIELDS = [
    "external_identifier", "patient_external_identifier", "patient_source_id", "source_id",
    "date", "age_at_visit", "msss", "edss", "fssc_visual", "fssc_brainstem", "fssc_pyramidal",
    "fssc_cerebellar", "fssc_sensory", "fssc_bowel", "fssc_mental", "pasat_score",
    "nhpt_dominant_time", "nhpt_nondominant_time", "timed_walk_trial1_time",
    "timed_walk_trial2_time", "timed_walk_trial1_incomplete_details",
    "timed_walk_trial2_incomplete_details", "disease_course", "disease_duration", "sdmt_score",
    "csf_igg", "csf_ocb", "csf_cell_count", "brain_volume", "white_matter_volume",
    "grey_matter_volume", "cortical_grey_matter_volume", "ventricular_csf_volume", "mri_date",
    "nhpt_nondominant_incomplete_details", "nhpt_dominant_incomplete_details",
    "ambulation_index"]

#: Requests that one task sorts. Large feeds get as many partitions as that takes.
REQUESTS_IN_A_TASK = 100_000

GENETICS_COLUMNS = ["gb_of_c_stat3", "gb_of_c_cd40", "gb_of_a_eps15l1"]


@dataclass
class Requests:
    """A batch of requests: rows, their bodies and order, and the output columns as (name,
    stored outcome column) pairs.

    ``rows`` holds each key with the feed's row as ``line``. Bodies repeat every member's name
    and take several times that room, so they are made only where they are read.
    """
    rows: DataFrame
    bodies: dict[str, Column]
    order: list
    outputs: list

    def with_bodies(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``insert_body`` and ``update_body`` instead of ``line``."""
        return rows.withColumns(self.bodies).drop("line")

    @property
    def frame(self) -> DataFrame:
        """The requests with their bodies, ready for :func:`plan_upsert`."""
        return self.with_bodies(self.rows)


def _key_order() -> list[Column]:
    return [F.col("source_id").asc_nulls_first(), F.col("external_identifier").asc_nulls_first()]


def _line(feed: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in feed.columns if c not in _delivery(feed)]).alias("line")


def _field(name: str) -> Column:
    """A column of the feed's row, for use in a body."""
    return F.col("line")[name].alias(name)


def _string_field(feed: DataFrame, name: str) -> Column:
    if name in feed.columns:
        return _field(name).cast("string").alias(name)
    return F.lit(None).cast("string").alias(name)


def _bodies(insert: Column, update: Column | None = None) -> dict[str, Column]:
    return {"insert_body": insert, "update_body": insert if update is None else update}


def repair_treatment_dates(feed: DataFrame) -> DataFrame:
    """The treatment feed with month/year start and end dates widened to full dates."""
    return (feed.withColumn("start_date", partial_date_start("start_date"))
            .withColumn("end_date", partial_date_end("end_date")))


def route_source(patient_number: Column) -> Column:
    """Source 2 for patient numbers below 2100 (unreadable reads as 0), else 6."""
    return F.when(lenient_int(patient_number) < ROUTING_THRESHOLD, F.lit(LOW_SOURCE)).otherwise(
        F.lit(HIGH_SOURCE))


# Output columns of each loader family: (output name, stored outcome column).
_COMMON_OUTPUTS = [(c, c) for c in ("txn_index", "source_id", "external_identifier",
                                    "update_code", "insert_code", "outcome")]
INSERT_FIRST_OUTPUTS = _COMMON_OUTPUTS + [("body", "insert_body")]
UPDATE_FIRST_OUTPUTS = _COMMON_OUTPUTS + [("body", "update_body"), ("error_message", "error_message")]


def _delivery(lines: DataFrame) -> list[str]:
    """The columns that say where a partner's line stood; other feeds have none."""
    return [c for c in ("file_name", "line_no") if c in lines.columns]


def _upload_order(lines: DataFrame, by_key: list[Column]) -> list[Column]:
    """Delivered lines apply in the order of their files, other rows by key and body."""
    return [F.col(c).asc_nulls_first() for c in _delivery(lines)] or by_key


def plain_requests(feed: DataFrame, columns: list[str]) -> Requests:
    """Insert-first requests whose body is the row itself, keyed by the feed's own key."""
    body = row_to_json([_field(c) for c in columns])
    rows = feed.select("source_id", "external_identifier", _line(feed))
    return Requests(rows, _bodies(body), _key_order() + [body], INSERT_FIRST_OUTPUTS)


def visit_load_requests(feed: DataFrame) -> Requests:
    """Insert-first visit requests: a 22-field insert body under source 6, the whole row to update."""
    six = F.lit(VISIT_INSERT_SOURCE)
    insert = row_to_json([six.alias(f) if f in ("patient_source_id", "source_id") else _field(f)
                          for f in VISIT_INSERT_FIELDS])
    update = row_to_json([_field(c) for c in feeds.VISIT_COLUMNS])
    rows = feed.select(F.lit(str(VISIT_INSERT_SOURCE)).alias("source_id"), "external_identifier", _line(feed))
    outputs = _COMMON_OUTPUTS + [("insert_body", "insert_body"), ("update_body", "update_body")]
    return Requests(rows, _bodies(insert, update), _key_order() + [insert, update], outputs)


def routed_requests(feed: DataFrame, columns: list[str]) -> Requests:
    """Update-first requests routed to source 2 or 6; identifiers stay text."""
    s = route_source(F.col("patient_external_identifier"))
    fields = [F.col("__s").alias(c) if c in ("patient_source_id", "source_id") else _field(c)
              for c in columns]
    body = row_to_json(fields)
    rows = feed.select(s.cast("string").alias("source_id"), "external_identifier", _line(feed),
                       s.alias("__s"), *_delivery(feed))
    order = [F.col("__s"), F.col("external_identifier").asc_nulls_first(), body]
    return Requests(rows, _bodies(body), _upload_order(feed, order), UPDATE_FIRST_OUTPUTS)


def visit_upload_requests(feed: DataFrame) -> Requests:
    """Update-first visit requests: integer ids, routed source ids, a fixed 37-field body."""
    ext = lenient_int(F.col("external_identifier"))
    patient = lenient_int(F.col("patient_external_identifier"))
    s = F.when(patient < ROUTING_THRESHOLD, F.lit(LOW_SOURCE)).otherwise(F.lit(HIGH_SOURCE))
    numbers = {"external_identifier": F.col("__ext"), "patient_external_identifier": F.col("__patient"),
               "patient_source_id": F.col("__s"), "source_id": F.col("__s")}
    fields = [numbers[f].alias(f) if f in numbers else _string_field(feed, f)
              for f in VISIT_UPLOAD_FIELDS]
    body = row_to_json(fields)
    rows = feed.select(s.cast("string").alias("source_id"),
                       ext.cast("string").alias("external_identifier"), _line(feed),
                       s.alias("__s"), ext.alias("__ext"), patient.alias("__patient"), *_delivery(feed))
    order = [F.col("__s"), F.col("__ext"), body]
    return Requests(rows, _bodies(body), _upload_order(feed, order), UPDATE_FIRST_OUTPUTS)


def partner_patient_requests(lines: DataFrame) -> Requests:
    """Update-first patient requests from partner lines, applied in delivery order.

    Genetics values become numbers (unreadable: 0.0), handedness ``U`` becomes
    blank, and the body is wrapped under ``patient``.
    """
    payload_cols = [c for c in lines.columns if c not in _delivery(lines)]
    fields = []
    for c in payload_cols:
        if c in GENETICS_COLUMNS:
            fields.append(lenient_float(_field(c)).alias(c))
        elif c == "handedness":
            fields.append(sentinel_recode(_field(c), "U", "").alias(c))
        else:
            fields.append(_field(c))
    body = json_envelope("patient", fields)
    rows = lines.select("source_id", "external_identifier", _line(lines), *_delivery(lines))
    return Requests(rows, _bodies(body), _upload_order(lines, _key_order()), UPDATE_FIRST_OUTPUTS)


@dataclass
class Loader:
    """How one loader builds its requests and where they go."""
    collection: str
    policy: str
    feed: str | None
    build: Callable[[DataFrame], Requests]
    logs: bool


LOADERS: dict[str, Loader] = {
    "load_patients": Loader("subjects", INSERT_FIRST, "patients",
                            lambda f: plain_requests(f, feeds.PATIENT_COLUMNS), False),
    "load_visits": Loader("visits", INSERT_FIRST, "visits", visit_load_requests, False),
    "load_attacks": Loader("attacks", INSERT_FIRST, "attacks",
                           lambda f: plain_requests(f, feeds.ATTACK_COLUMNS), False),
    "load_treatments": Loader("treatments", INSERT_FIRST, "treatments",
                              lambda f: plain_requests(repair_treatment_dates(f),
                                                       feeds.TREATMENT_COLUMNS), False),
    "upload_patients": Loader("subjects", UPDATE_FIRST, None, partner_patient_requests, True),
    "upload_visits": Loader("visits", UPDATE_FIRST, "visits", visit_upload_requests, True),
    "upload_attacks": Loader("attacks", UPDATE_FIRST, "attacks",
                             lambda f: routed_requests(f, feeds.ATTACK_COLUMNS), True),
    "upload_treatments": Loader("treatments", UPDATE_FIRST, "treatments",
                                lambda f: routed_requests(repair_treatment_dates(f),
                                                          feeds.TREATMENT_COLUMNS), True),
}


def loader_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows a loader sends: its extract feed, or the partner lines for partner patients."""
    loader = LOADERS[name]
    if loader.feed is None:
        return read_table(spark, root, "partner_subject_feed")
    return feeds.FEED_BUILDERS[loader.feed](RegistryTables(spark, root))


def requests_for(name: str, rows: DataFrame) -> Requests:
    """The request batch loader ``name`` sends for ``rows``."""
    return LOADERS[name].build(rows)


def run_loader(spark: SparkSession, name: str, rows: DataFrame, store: TargetStore,
               run_folder: str, run_id: str = "run", base_seq: int | None = None,
               info: dict | None = None) -> DataFrame:
    """Apply loader ``name`` to ``rows`` against ``store``; returns the stored outcomes.

    Writes, under ``run_folder``: the outcomes, the call transcript and, for
    update-first loaders, the thin and full logs; commits the new target
    version to ``store``. ``base_seq`` pins the target version the batch is
    decided against (default: the current one).
    """
    return apply_requests(spark, name, requests_for(name, rows), store, run_folder, run_id, base_seq, info,
                          partitions=partitions_for(rows, REQUESTS_IN_A_TASK))


def apply_requests(spark: SparkSession, name: str, req: Requests, store: TargetStore, run_folder: str,
                   run_id: str = "run", base_seq: int | None = None, info: dict | None = None,
                   needs_source: bool = True, partitions: list[int] | None = None) -> DataFrame:
    """Apply the requests of loader ``name`` as ``run_loader`` does; ``partitions`` is that of ``dense_index``."""
    loader = LOADERS[name]
    if base_seq is None:
        base_seq, _ = store.latest(loader.collection)
    prior = store.read(loader.collection, base_seq)
    decided, counts = outcome_counts(decide_upsert(req.rows, prior, loader.policy, req.order, needs_source, partitions))
    stored = store_outcomes(decided, loader.policy, loader.collection, f"{run_folder}/outcomes", req.with_bodies)

    write_rows(audit.transcript(stored, run_id), f"{run_folder}/transcript")
    if loader.logs:
        label = audit.LOG_LABELS[loader.collection]
        with_body = stored.withColumn("body", F.col("update_body"))
        audit.write_lines(audit.thin_log(with_body, label), f"{run_folder}/thin_log", "line")
        audit.write_lines(audit.full_log(with_body, label), f"{run_folder}/full_log", "entry")
    store.commit(loader.collection, next_state(prior, stored), base_seq,
                 {"loader": name, "run_id": run_id, "read": base_seq, "counts": counts.get, **(info or {})})
    return stored.select([F.col(src).alias(name) for name, src in req.outputs])


def outcome_counts(outcomes: DataFrame) -> tuple[DataFrame, Observation]:
    """``outcomes``, and their rows, inserted, updated and failed counts, taken as they are written."""
    counts = Observation()
    return outcomes.observe(
        counts,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("outcome").isin("update_failed", "insert_failed")).alias("failed"),
    ), counts


def _run(spark: SparkSession, root: str, name: str) -> DataFrame:
    folder = new_run_folder(spark, name)
    store = TargetStore(spark, f"{state_root(spark)}/targets")
    # Stored first, since the rows are counted, sampled and sorted.
    loader_input(spark, root, name).write.parquet(f"{folder}/feed")
    return run_loader(spark, name, spark.read.parquet(f"{folder}/feed"), store, folder)


def load_patients(spark: SparkSession, root: str) -> DataFrame:
    """Insert-first load of the patient feed into the shared subjects target."""
    return _run(spark, root, "load_patients")


def load_visits(spark: SparkSession, root: str) -> DataFrame:
    """Insert-first load of the visit feed into the shared visits target."""
    return _run(spark, root, "load_visits")


def load_attacks(spark: SparkSession, root: str) -> DataFrame:
    """Insert-first load of the relapse feed into the shared attacks target."""
    return _run(spark, root, "load_attacks")


def load_treatments(spark: SparkSession, root: str) -> DataFrame:
    """Insert-first load of the date-repaired treatment feed into the shared treatments target."""
    return _run(spark, root, "load_treatments")


def upload_patients(spark: SparkSession, root: str) -> DataFrame:
    """Update-first upload of partner patient lines into the shared subjects target."""
    return _run(spark, root, "upload_patients")


def upload_visits(spark: SparkSession, root: str) -> DataFrame:
    """Update-first upload of visit rows into the shared visits target."""
    return _run(spark, root, "upload_visits")


def upload_attacks(spark: SparkSession, root: str) -> DataFrame:
    """Update-first upload of relapse rows into the shared attacks target."""
    return _run(spark, root, "upload_attacks")


def upload_treatments(spark: SparkSession, root: str) -> DataFrame:
    """Update-first upload of date-repaired treatment rows into the shared treatments target."""
    return _run(spark, root, "upload_treatments")


API_BASE_URL_CONF = "spark.regsync.api.baseUrl"
API_PARALLELISM_CONF = "spark.regsync.api.parallelism"


def rest_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Send the partner patient upload to the registry API and record every attempt.

    The endpoint comes from ``spark.regsync.api.baseUrl``; without one the
    calls are recorded as not sent. Attempts are written once to the run
    folder and returned from there.
    """
    from regsync.operators.numbering import dense_index
    from regsync.operators.rest import DryRunTransport, HttpTransport, deliver
    from regsync.operators.upsert import resource_paths

    req = partner_patient_requests(read_table(spark, root, "partner_subject_feed"))
    numbered = req.with_bodies(dense_index(req.rows, req.order))
    insert_path, update_path = resource_paths(LOADERS["upload_patients"].collection)
    numbered = numbered.withColumn("insert_path", insert_path).withColumn("update_path", update_path)
    base_url = spark.conf.get(API_BASE_URL_CONF, None)
    transport = HttpTransport(base_url) if base_url else DryRunTransport()
    parallelism = int(spark.conf.get(API_PARALLELISM_CONF, "8"))
    folder = new_run_folder(spark, "rest_delivery")
    deliver(numbered, transport, UPDATE_FIRST, parallelism).write.parquet(f"{folder}/attempts")
    return spark.read.parquet(f"{folder}/attempts")
