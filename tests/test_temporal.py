"""As-of and point-in-interval joins against a brute-force pairing."""

from __future__ import annotations

import datetime as dt
import random

from leasemart.operators.temporal import asof_join, point_in_interval_join, previous_in_key, spans_at

T0 = dt.datetime(2024, 1, 1)


def _brute_asof(left, right):
    out = []
    for lid, k, t in left:
        cands = [(rt, rid, v) for rid, rk, rt, v in right
                 if k is not None and t is not None and rk == k and rt is not None and rt <= t]
        best = max(cands) if cands else (None, None, None)
        out.append((lid, k, t, best[1], best[2]))
    return sorted(out, key=repr)


def _rows(n_left, n_right, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]

    def when():
        if rnd.random() < 0.05:
            return None
        # spread over a few days, with repeated instants for ties
        return T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 5, 3))

    left = [(f"l{i}", rnd.choice(keys), when()) for i in range(n_left)]
    right = [(f"r{i:03d}", rnd.choice(keys), when(), rnd.randrange(100)) for i in range(n_right)]
    return left, right


def test_asof_matches_brute_force(spark):
    for seed in range(3):
        left, right = _rows(120, 80, seed)
        ldf = spark.createDataFrame(left, "lid string, k string, t timestamp")
        rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp, v int")
        for bucket in (3600, 86400, 86400 * 30):
            got = asof_join(ldf, rdf, "k", "t", "rt", "lid", "rid", ["v"], "m_",
                            bucket_seconds=bucket)
            rows = sorted((tuple(r) for r in got.collect()), key=repr)
            assert rows == _brute_asof(left, right), (seed, bucket)


def test_interval_join_matches_brute_force(spark):
    # Made-up ownership spans: back to back per key, the last one open.
    spans = []
    for k in ("hot", "a"):
        t = T0
        for i in range(12):
            nxt = t + dt.timedelta(hours=7 * (i % 3 + 1))
            spans.append((k, f"{k}-owner{i}", t, None if i == 11 else nxt))
            t = nxt
    rnd = random.Random(7)
    facts = [(f"f{i}", rnd.choice(["hot", "a", "b", None]),
              T0 + dt.timedelta(hours=rnd.randrange(-10, 200))) for i in range(150)]
    facts.append(("exact", "hot", spans[3][2]))
    sdf = spark.createDataFrame(spans, "k string, owner string, s timestamp, e timestamp")
    fdf = spark.createDataFrame(facts, "fid string, k string, t timestamp")
    got = point_in_interval_join(fdf, sdf, "k", "t", "s", "e", ["owner"], "span_",
                                 bucket_seconds=3600 * 5)
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    expected = []
    for fid, k, t in facts:
        hit = [(s, e, o) for sk, o, s, e in spans if sk == k and s <= t and (e is None or t < e)]
        s, e, o = hit[0] if hit else (None, None, None)
        expected.append((fid, k, t, s, e, o))
    assert rows == sorted(expected, key=repr)


def test_strict_self_asof_gives_previous_row(spark):
    left, _ = _rows(150, 0, 11)
    rows = [(lid, k, t, i % 7) for i, (lid, k, t) in enumerate(left)]
    df = spark.createDataFrame(rows, "id string, k string, t timestamp, v int")
    got = asof_join(df, df, "k", "t", "t", "id", "id", ["v"], "prev_", strict=True)
    out = sorted((tuple(r) for r in got.collect()), key=repr)
    expected = []
    for rid, k, t, v in rows:
        earlier = [(t2, id2, v2) for id2, k2, t2, v2 in rows
                   if k is not None and t is not None and k2 == k and t2 is not None
                   and (t2, id2) < (t, rid)]
        best = max(earlier) if earlier else (None, None, None)
        expected.append((rid, k, t, v, best[1], best[2]))
    assert out == sorted(expected, key=repr)


def test_forward_asof_matches_brute_force(spark):
    for seed in range(2):
        left, right = _rows(120, 80, seed + 20)
        ldf = spark.createDataFrame(left, "lid string, k string, t timestamp")
        rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp, v int")
        for bucket in (3600, 86400):
            got = asof_join(ldf, rdf, "k", "t", "rt", "lid", "rid", ["v"], "m_",
                            bucket_seconds=bucket, forward=True)
            rows = sorted((tuple(r) for r in got.collect()), key=repr)
            expected = []
            for lid, k, t in left:
                cands = [(rt, rid, v) for rid, rk, rt, v in right
                         if k is not None and t is not None and rk == k
                         and rt is not None and rt >= t]
                best = min(cands) if cands else (None, None, None)
                expected.append((lid, k, t, best[1], best[2]))
            assert rows == sorted(expected, key=repr), (seed, bucket)


def test_strict_forward_self_asof_gives_next_row(spark):
    left, _ = _rows(150, 0, 31)
    rows = [(lid, k, t, i % 5) for i, (lid, k, t) in enumerate(left)]
    df = spark.createDataFrame(rows, "id string, k string, t timestamp, v int")
    got = asof_join(df, df, "k", "t", "t", "id", "id", ["v"], "next_", strict=True,
                    forward=True, bucket_seconds=3600 * 7)
    out = sorted((tuple(r) for r in got.collect()), key=repr)
    expected = []
    for rid, k, t, v in rows:
        later = [(t2, id2, v2) for id2, k2, t2, v2 in rows
                 if k is not None and t is not None and k2 == k and t2 is not None
                 and (t2, id2) > (t, rid)]
        best = min(later) if later else (None, None, None)
        expected.append((rid, k, t, v, best[1], best[2]))
    assert out == sorted(expected, key=repr)


def test_previous_row_matches_brute_force(spark):
    for seed in range(2):
        rows = [r for r in _rows(150, 0, seed)[0] if r[1] and r[2]]
        df = spark.createDataFrame(rows, "id string, k string, t timestamp").repartition(4)
        for bucket in (3600 * 5, 86400 * 30):
            got = {r.id: r.prev_id for r in previous_in_key(df, "k", "t", "id", ["id", "t"], bucket_seconds=bucket).collect()}
            want = {}
            for key in {r[1] for r in rows}:
                own = [i for _, i in sorted((t, i) for i, k, t in rows if k == key)]
                want |= dict(zip(own, [None, *own]))
            assert got == want


def test_overlapping_spans_match_brute_force(spark):
    rnd = random.Random(11)

    def when():  # some before 1970, and often the same instants
        return dt.datetime(1969, 12, 20) + dt.timedelta(hours=12 * rnd.choice([rnd.randrange(60), rnd.randrange(40_000)]))

    points = [(i, rnd.choice(["hot", "hot", "a", None]), when() if i % 9 else None) for i in range(150)]
    spans = []
    for i in range(150):
        start = when()
        length = dt.timedelta(hours=rnd.choice([-12, 0, 1, 12, 36, 24 * 45, 24 * 3000]))
        spans.append((i, rnd.choice(["hot", "hot", "a", None]), start, None if i % 7 == 0 else start + length))
    got = spans_at(spark.createDataFrame(points, "p int, k string, t timestamp"),
                   spark.createDataFrame(spans, "s int, k string, since timestamp, until timestamp"), "k", "t", "since", "until")
    want = {(p, s) for p, k, t in points for s, key, since, until in spans
            if t and k and k == key and since <= t and (until is None or t < until)}
    found = [(r.p, r.s) for r in got.collect()]
    assert want and sorted(found) == sorted(want)
