"""The keyed upsert against a row-by-row replay of the same requests."""

import random

import pytest
from regsync.operators.storage import TargetStore
from regsync.operators.upsert import INSERT_FIRST, UPDATE_FIRST, decide_upsert, next_state, plan_upsert, store_outcomes
from regsync.plans import loaders

SCHEMA = "source_id string, external_identifier string, insert_body string, update_body string, o int"
STATE = "source_id string, external_identifier string, body string"


def replay(requests, prior, policy):
    target = {(s, e): b for s, e, b in prior}
    out = []
    for s, e, ib, ub, _ in sorted(requests, key=lambda r: r[4]):
        key = (s, e)
        blank = s is None or s.strip() == "" or e is None or e.strip() == ""
        if policy == INSERT_FIRST:
            if key not in target and not blank:
                target[key] = ib
                out.append(("inserted", None, 201))
            elif key in target:
                target[key] = ub
                out.append(("updated", 202, 422))
            else:
                out.append(("update_failed", 422, 422))
        else:
            if key in target:
                target[key] = ub
                out.append(("updated", 202, None))
            elif not blank:
                target[key] = ib
                out.append(("inserted", 422, 201))
            else:
                out.append(("insert_failed", 422, 422))
    return out, target


@pytest.mark.parametrize("policy", [INSERT_FIRST, UPDATE_FIRST])
def test_matches_replay(spark, policy):
    rng = random.Random(7)
    keys = [("8", "10"), ("8", "11"), ("2", "0042"), ("8", ""), (None, "5"), ("6", None), ("8", " 7")]
    requests = []
    for o in range(200):
        s, e = rng.choice(keys)
        requests.append((s, e, f'{{"i":{o}}}', f'{{"u":{o}}}', o))
    prior = [("8", "10", "{}"), ("8", "", "{}"), ("9", "99", "{}")]
    req_df = spark.createDataFrame(requests, SCHEMA)
    prior_df = spark.createDataFrame(prior, STATE)
    planned = plan_upsert(req_df, prior_df, policy, ["o"], "attacks").cache()
    got = [(r.outcome, r.update_code, r.insert_code)
           for r in planned.orderBy("txn_index").collect()]
    expected, final = replay(requests, prior, policy)
    assert got == expected
    assert [r.txn_index for r in planned.orderBy("txn_index").collect()] == list(range(1, 201))
    state = {(r.source_id, r.external_identifier): r.body
             for r in next_state(prior_df, planned).collect()}
    assert state == final


def test_attempts_record_calls(spark):
    req = spark.createDataFrame([("8", "1", "{}", "{}", 1), ("8", "1", "{}", "{}", 2)], SCHEMA)
    prior = spark.createDataFrame([], STATE)
    rows = plan_upsert(req, prior, UPDATE_FIRST, ["o"], "visits").orderBy("txn_index").collect()
    assert [[a.verb for a in r.attempts] for r in rows] == [["PUT", "POST"], ["PUT"]]
    assert rows[0].attempts[0].path == "api/v1/sources/8/visits/1"
    assert rows[0].attempts[1].path == "api/v1/visits"


@pytest.mark.parametrize("policy", [INSERT_FIRST, UPDATE_FIRST])
def test_stored_outcomes_hold_every_body_once(spark, tmp_path, policy):
    req = spark.createDataFrame([("8", "1", "{}", "{}", 1), ("8", "1", '{"i":2}', '{"u":2}', 2), ("8", "", "{}", "{}", 3)], SCHEMA)
    planned = plan_upsert(req, spark.createDataFrame([], STATE), policy, ["o"], "visits")
    stored = store_outcomes(planned, policy, "visits", f"{tmp_path}/outcomes").select(planned.columns)
    assert stored.orderBy("txn_index").collect() == planned.orderBy("txn_index").collect()
    written = spark.read.parquet(f"{tmp_path}/outcomes").orderBy("txn_index")
    assert not {"attempts", "stored_body"} & set(written.columns)
    assert [r.update_body for r in written.collect()] == [None, '{"u":2}', None]


def test_requests_are_not_shuffled_to_be_decided(spark):
    req = spark.createDataFrame([("8", str(i % 90), "{}", f'{{"i":{i}}}', i) for i in range(200)], SCHEMA)
    decided = decide_upsert(req, spark.createDataFrame([], STATE), INSERT_FIRST, ["o"], partitions=[3])
    shuffles = [line for line in decided._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert "rightHint=(strategy=broadcast)" in shuffles[0]
    assert [r.is_last for r in decided.orderBy("txn_index").collect()] == [i >= 110 for i in range(200)]


FEED = [("8", "1", "a"), ("8", "1", "b"), ("8", "2", None), ("8", "", "c"), ("8", None, "d"), (None, "5", "e")]
FEED_COLUMNS = ["source_id", "external_identifier", "name"]


def test_outcomes_are_counted_as_they_are_written(spark, tmp_path):
    store = TargetStore(spark, f"{tmp_path}/targets")
    rows = spark.createDataFrame(FEED, "source_id string, external_identifier string, name string")
    for run, kept in enumerate([rows, rows.limit(0)]):
        loaders.apply_requests(spark, "load_attacks", loaders.plain_requests(kept, FEED_COLUMNS), store, f"{tmp_path}/{run}")
    assert store.manifest("attacks", 1)["counts"] == {"rows": 6, "inserted": 2, "updated": 1, "failed": 3}
    assert store.manifest("attacks", 2)["counts"] == {"rows": 0, "inserted": 0, "updated": 0, "failed": 0}
