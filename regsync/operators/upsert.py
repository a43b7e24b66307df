"""Keyed upserts with per-record outcomes, in the registry API's status vocabulary.

A batch of requests is applied one by one, in a stated total order, to a
target keyed by ``(source_id, external_identifier)``:

- inserting stores the body (201) when the key is absent and not blank, else 422;
- updating replaces the body (202) when the key is present, else 422.

``insert_first`` tries an insert and, unless it gets 201, an update.
``update_first`` tries an update and, on 422, an insert. Within one key the
outcome of a row depends only on whether the key was present before the
batch, whether it is blank, and whether the row is the key's first, so the
whole batch is decided with one global numbering and per-key aggregates;
nothing is replayed row by row and no key's rows are gathered in one place.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from regsync.operators.numbering import dense_index
from regsync.operators.relational import null_safe_join
from regsync.operators.storage import write_rows

INSERT_FIRST = "insert_first"
UPDATE_FIRST = "update_first"
KEY = ["source_id", "external_identifier"]
UNPROCESSABLE = "Unprocessable Entity"

CREATED, ACCEPTED, UNPROCESSABLE_CODE = 201, 202, 422


def blank_value(c: Column) -> Column:
    """NULL, empty or nothing but spaces."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_key(source_id: Column, external_identifier: Column) -> Column:
    """A key part that is NULL or empty after trimming makes the key blank."""
    return blank_value(source_id) | blank_value(external_identifier)


#: What ``url_encode`` writes differently from a path segment, where - . _ ~ stay and all else is encoded.
_SEGMENT = {"+": "%20", "*": "%2A", "%7E": "~"}


def url_segment(c: Column) -> Column:
    """Percent-encode a value for a path segment."""
    encoded = F.url_encode(c)
    for written, wanted in _SEGMENT.items():
        encoded = F.replace(encoded, F.lit(written), F.lit(wanted))
    return encoded


INSERT_PATH = "api/v1/{collection}"
UPDATE_PATH = "api/v1/sources/{source_id}/{collection}/{external_identifier}"


def resource_paths(collection: str, update_path: str = UPDATE_PATH) -> tuple[Column, Column]:
    """Insert and update path of each request; a missing part of the key is empty.

    ``update_path`` may name ``{source_id}``, ``{collection}`` and ``{external_identifier}``.
    """
    def filled(part: str) -> Column:
        if part == "{collection}":
            return F.lit(collection)
        return url_segment(F.coalesce(F.col(part[1:-1]), F.lit(""))) if part.startswith("{") else F.lit(part)
    return (F.lit(INSERT_PATH.format(collection=collection)),
            F.concat(*map(filled, re.split(r"(\{\w+\})", update_path))))


def _attempt(verb: str, path: Column, body: Column, code: Column) -> Column:
    return F.struct(F.lit(verb).alias("verb"), path.alias("path"), body.alias("body"),
                    code.cast("int").alias("code"))


#: Requests whose flags are broadcast, at about one byte each. Larger batches are shuffled for it.
BROADCAST_MAX_REQUESTS = 200_000_000


def _with_flags(numbered: DataFrame, rows: int, flags: DataFrame) -> DataFrame:
    """``numbered``, which has so many ``rows``, with the true-or-false columns that ``flags`` holds per ``txn_index``.

    A flag of 64 requests fits one number. These are small enough to be sent to every task,
    so the requests with their long texts are not shuffled.
    """
    names = [c for c in flags.columns if c != "txn_index"]
    bit = (F.col("txn_index") % 64).cast("int")
    words = flags.groupBy(F.floor(F.col("txn_index") / 64).alias("__word")).agg(
        *[F.bit_or(F.call_function("shiftleft", F.col(c).cast("long"), bit)).alias(f"__{c}") for c in names])
    if rows <= BROADCAST_MAX_REQUESTS:
        words = F.broadcast(words)
    return (numbered.withColumn("__word", F.floor(F.col("txn_index") / 64)).join(words, "__word")
            .withColumns({c: F.getbit(f"__{c}", bit) == 1 for c in names}).drop("__word", *[f"__{c}" for c in names]))


def plan_upsert(requests: DataFrame, prior_state: DataFrame, policy: str,
                order: list[Column | str], collection: str, needs_source: bool = True) -> DataFrame:
    """Decide every request of a batch against a prior target state, and show the calls made.

    ``requests`` holds ``source_id``, ``external_identifier``, ``insert_body``
    and ``update_body``. Returns the rows of ``decide_upsert`` with ``stored_body``
    (what the target keeps after the row) and ``attempts``, the calls made in order.
    """
    return with_calls(decide_upsert(requests, prior_state, policy, order, needs_source), policy, collection)


def decide_upsert(requests: DataFrame, prior_state: DataFrame, policy: str, order: list[Column | str],
                  needs_source: bool = True, partitions: list[int] | None = None) -> DataFrame:
    """Decide every request of a batch by its key alone.

    A key without an external identifier is never stored, nor, if ``needs_source``,
    one with a blank source id.

    ``requests`` holds ``source_id`` and ``external_identifier``; all other columns are
    kept. Returns one row per request with ``txn_index`` (1..N in ``order``), both status
    codes (NULL when a call was not made), ``outcome``, ``error_message`` and ``is_last``
    (the key's last row). ``partitions`` is that of ``dense_index``.
    """
    if policy not in (INSERT_FIRST, UPDATE_FIRST):
        raise ValueError(f"unknown policy {policy}")
    counted = Observation()
    numbered = dense_index(requests, order, partitions=partitions, counted=counted)
    per_key = numbered.groupBy(*KEY).agg(F.min("txn_index").alias("__first"),
                                         F.max("txn_index").alias("__last"))
    present = prior_state.select(*KEY).distinct().withColumn("__present", F.lit(True))
    per_key = null_safe_join(per_key, present, KEY, "left")
    keyed = null_safe_join(numbered.select(*KEY, "txn_index"), per_key.hint("shuffle_hash"), KEY, "inner")
    rows = _with_flags(numbered, counted.get["rows"], keyed.select(
        "txn_index", (F.col("txn_index") == F.col("__first")).alias("__is_first"),
        (F.col("txn_index") == F.col("__last")).alias("is_last"),
        F.coalesce(F.col("__present"), F.lit(False)).alias("__was_present")))

    is_first, was_present = F.col("__is_first"), F.col("__was_present")
    blank = (blank_key(F.col("source_id"), F.col("external_identifier")) if needs_source
             else blank_value(F.col("external_identifier")))
    null_int = F.lit(None).cast("int")

    if policy == INSERT_FIRST:
        outcome = (F.when(is_first & ~was_present & ~blank, F.lit("inserted"))
                   .when(was_present | ~blank, F.lit("updated"))
                   .otherwise(F.lit("update_failed")))
        inserted = F.col("outcome") == "inserted"
        insert_code = F.when(inserted, F.lit(CREATED)).otherwise(F.lit(UNPROCESSABLE_CODE))
        update_code = (F.when(inserted, null_int)
                       .when(F.col("outcome") == "updated", F.lit(ACCEPTED))
                       .otherwise(F.lit(UNPROCESSABLE_CODE)))
    else:
        outcome = (F.when(was_present | (~blank & ~is_first), F.lit("updated"))
                   .when(~blank, F.lit("inserted"))
                   .otherwise(F.lit("insert_failed")))
        updated = F.col("outcome") == "updated"
        update_code = F.when(updated, F.lit(ACCEPTED)).otherwise(F.lit(UNPROCESSABLE_CODE))
        insert_code = (F.when(updated, null_int)
                       .when(F.col("outcome") == "inserted", F.lit(CREATED))
                       .otherwise(F.lit(UNPROCESSABLE_CODE)))
    failed = F.col("outcome").isin("update_failed", "insert_failed")
    return (rows.withColumn("outcome", outcome)
            .withColumn("insert_code", insert_code.cast("int"))
            .withColumn("update_code", update_code.cast("int"))
            .withColumn("error_message", F.when(failed, F.lit(UNPROCESSABLE)))
            .drop("__is_first", "__was_present"))


def with_calls(decided: DataFrame, policy: str, collection: str) -> DataFrame:
    """Add ``stored_body`` and ``attempts``, which follow from the other columns of an outcome."""
    insert_path, update_path = resource_paths(collection)
    insert = _attempt("POST", insert_path, F.col("insert_body"), F.col("insert_code"))
    update = _attempt("PUT", update_path, F.col("update_body"), F.col("update_code"))
    first, second, done = (insert, update, "inserted") if policy == INSERT_FIRST else (update, insert, "updated")
    stored = (F.when(F.col("outcome") == "inserted", F.col("insert_body"))
              .when(F.col("outcome") == "updated", F.col("update_body")))
    return (decided.withColumn("stored_body", stored)
            .withColumn("attempts", F.when(F.col("outcome") == done, F.array(first)).otherwise(F.array(first, second))))


def store_outcomes(planned: DataFrame, policy: str, collection: str, path: str,
                   with_bodies: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write the outcomes of ``plan_upsert`` under ``path``, every body once, and read them back.

    Outcomes of ``decide_upsert`` may hold what bodies are made of instead. They are stored
    like that, and ``with_bodies`` makes the bodies on reading.
    """
    if with_bodies:
        write_rows(planned, path)
        return with_calls(with_bodies(planned.sparkSession.read.parquet(path)), policy, collection)
    same = F.col("update_body").eqNullSafe(F.col("insert_body"))
    write_rows(planned.drop("stored_body", "attempts").withColumn("same_body", same)
               .withColumn("update_body", F.when(~same, F.col("update_body"))), path)
    stored = planned.sparkSession.read.parquet(path)
    body = F.when(F.col("same_body"), F.col("insert_body")).otherwise(F.col("update_body"))
    return with_calls(stored.withColumn("update_body", body).drop("same_body"), policy, collection)


def next_state(prior_state: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The target after a batch: per key the last successfully stored body; untouched keys kept.

    Within a key either every row succeeds or every row fails, so the key's
    last row says which body the target ends with. Whether it succeeded is read from
    its outcome, so that no body is made to find out.
    """
    changed = (outcomes.where(F.col("is_last") & F.col("outcome").isin("inserted", "updated"))
               .select(*KEY, F.col("stored_body").alias("body")))
    kept = null_safe_join(prior_state.select(*KEY, "body"), changed.select(*KEY), KEY, "left_anti")
    return kept.unionByName(changed)
