"""Approximate reports against exact values."""

from __future__ import annotations

import math
from collections import defaultdict

from compare import duck
from leasemart.context import DEFAULT_CONTEXT
from leasemart.plans import comms
from leasemart.sources.tables import Tables


def test_percentiles_of_response_times(spark, sf001):
    seconds = defaultdict(list)
    for r in comms.response_times_frame(Tables(spark, sf001), DEFAULT_CONTEXT).collect():
        seconds[r.assigned_property_id, r.in_time.date().replace(day=1)].append(r.seconds)
    got = {(r.property_id, r.month): (r.n_pairs, r.p50, r.p90) for r in comms.response_time_percentiles(spark, sf001).collect()}
    assert len(got) > 20
    assert got == {k: (len(v), *(sorted(v)[math.ceil(p * len(v)) - 1] for p in (0.5, 0.9))) for k, v in seconds.items()}


def test_distinct_contacts(spark, sf001):
    want = duck(sf001).execute("""
        SELECT p.assigned_property_id, date_trunc('month', c.created_at)::DATE, count(DISTINCT person)
        FROM (SELECT *, unnest(persons) AS person FROM communication_log WHERE direction = 'in') c
        JOIN leasing_party p ON p.id = c.parties[1] GROUP BY ALL""").fetchall()
    got = {(r.property_id, r.month): r.persons for r in comms.distinct_contacts_approx(spark, sf001).collect()}
    assert len(got) == len(want) > 20
    assert all(abs(got[p, m] - n) <= max(1, 0.04 * n) for p, m, n in want)
