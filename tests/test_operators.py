"""Distributed operators against brute-force versions on small, skewed inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from regsync.operators.graph import connected_components
from regsync.operators.numbering import dense_index
from regsync.operators.ordered import month_bucket, running_max_in_groups, sequence_in_groups
from regsync.operators.ranges import overlapping_pairs, points_in_intervals


def test_dense_index_is_gap_free_and_ordered(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(7)
    out = dense_index(df, [F.col("k"), F.col("s").asc_nulls_first()]).collect()
    idx = sorted(r.txn_index for r in out)
    assert idx == list(range(1, 3001))
    ordered = [(r.k, r.s) for r in sorted(out, key=lambda r: r.txn_index)]
    key = lambda t: (t[0], "" if t[1] is None else "~" + t[1])
    assert ordered == sorted(ordered, key=key)


def _visits(rng):
    rows, vid = [], 0
    for subject, n in [(7, 400), (1, 3), (2, 1), (3, 30)]:
        for _ in range(n):
            vid += 1
            rows.append((vid, subject, dt.date(2000, 1, 1) + dt.timedelta(days=rng.randint(0, 6000))))
    return rows


def test_sequence_in_groups_matches_sort(spark):
    rows = _visits(random.Random(2))
    df = spark.createDataFrame(rows, "visitid long, subjectid long, examdate date")
    out = sequence_in_groups(df, "subjectid", ["examdate", "visitid"], month_bucket("examdate"),
                             "n", ["examdate"]).collect()
    got = {r.visitid: (r.n, r.prev_examdate) for r in out}
    expected = {}
    for s in {r[1] for r in rows}:
        mine = sorted([r for r in rows if r[1] == s], key=lambda r: (r[2], r[0]))
        for i, r in enumerate(mine):
            expected[r[0]] = (i + 1, mine[i - 1][2] if i else None)
    assert got == expected


def test_running_max_is_as_of_lookup(spark):
    rng = random.Random(3)
    events = []
    for i in range(600):
        subject = rng.choice([7, 7, 7, 1, 2])
        d = dt.date(2001, 1, 1) + dt.timedelta(days=rng.randint(0, 4000))
        kind = rng.choice([0, 1])
        events.append((subject, d, kind, i, (d, i) if kind == 0 else None))
    df = spark.createDataFrame(events, "s long, d date, kind int, id long, rel struct<d:date,a:long>")
    out = running_max_in_groups(df, "s", ["d", "kind", "id"], month_bucket("d"), F.col("rel"), "m")
    got = {r.id: (tuple(r.m) if r.m else None) for r in out.collect()}
    for s, d, kind, i, _ in events:
        prior = [e for e in events if e[0] == s and e[2] == 0 and (e[1], e[2], e[3]) <= (d, kind, i)]
        want = max(((e[1], e[3]) for e in prior), default=None)
        assert got[i] == want


def test_overlaps_and_points_match_all_pairs(spark):
    rng = random.Random(4)
    iv = []
    for i in range(120):
        s = dt.date(2010, 1, 1) + dt.timedelta(days=rng.randint(0, 3000))
        iv.append((rng.choice([1, 1, 2]), i, s, s + dt.timedelta(days=rng.randint(0, 900))))
    df = spark.createDataFrame(iv, "g long, id long, start date, end date")
    got = {(r.id_a, r.id_b, r.overlap_start, r.overlap_end)
           for r in overlapping_pairs(df, "g", "id", "start", "end").collect()}
    want = set()
    for a in iv:
        for b in iv:
            if a[0] == b[0] and a[1] < b[1] and max(a[2], b[2]) <= min(a[3], b[3]):
                want.add((a[1], b[1], max(a[2], b[2]), min(a[3], b[3])))
    assert got == want
    pts = [(rng.choice([1, 2]), 1000 + j, dt.date(2010, 1, 1) + dt.timedelta(days=rng.randint(0, 4000)))
           for j in range(80)]
    pdf = spark.createDataFrame(pts, "g long, pid long, p date")
    got = {(r.pid, r.id) for r in points_in_intervals(pdf, df, "g", "p", "start", "end").collect()}
    want = {(p[1], i[1]) for p in pts for i in iv if p[0] == i[0] and i[2] <= p[2] <= i[3]}
    assert got == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 60), f"t{rng.randint(1, 45)}") for _ in range(70)]
    edges += [(s, "hot") for s in range(100, 130)]
    got = {r.subjectid: r.component for r in connected_components(
        spark.createDataFrame(edges, "subjectid long, token string"), "subjectid", "token").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, t in edges:
        parent[find(("s", s))] = find(("t", t))
    groups = {}
    for s, _ in edges:
        groups.setdefault(find(("s", s)), set()).add(s)
    want = {s: min(members) for members in groups.values() for s in members}
    assert got == want
