"""The signing forecast: what it sees of the past, what it ignores, and how good it is."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leasemart.context import RunContext, utc_session
from leasemart.plans import forecast
from leasemart.sources.tables import Tables

DAY = dt.timedelta(days=1)
READ = ("leasing_party", "party_task", "communication_log", "lease_quote", "quote_promotion", "lease_contract",
        "screening_request")
TIMES = ("created_at", "end_date", "sign_date")
CTX = RunContext(as_of=dt.datetime(2024, 9, 15, 12))


def _grade(days, limits):
    return len(limits) + 1 if days is None else sum(days > d for d in limits)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_descriptions_of_the_past(spark, data_dir, folder):
    """Every look at every party, against a plain loop over all events."""
    utc_session(spark)
    t, now = Tables(spark, os.path.join(data_dir, folder)), CTX.as_of

    def rows(name, *cols):
        return getattr(t, name).select(*[
            F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if c in TIMES else F.col(c) for c in cols]).collect()

    def time(text):
        return text and dt.datetime.fromisoformat(text)

    events = defaultdict(list)
    for kind, table in [("quote", "lease_quote"), ("application", "quote_promotion"),
                        ("application", "screening_request"), ("contract", "lease_contract")]:
        for r in rows(table, "party_id", "created_at"):
            events[r.party_id, kind].append(time(r.created_at))
    for r in rows("party_task", "party_id", "name", "created_at"):
        if r.name == "APPOINTMENT":
            events[r.party_id, "tour"].append(time(r.created_at))
    for r in t.communication_log.select(F.explode("parties").alias("p"), F.date_format(
            "created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")).collect():
        events[r.p, "message"].append(time(r.at))
    signed = defaultdict(list)
    for r in rows("lease_contract", "party_id", "sign_date"):
        if r.sign_date:
            signed[r.party_id].append(time(r.sign_date))

    want = {}
    for p in rows("leasing_party", "id", "workflow_name", "created_at", "end_date"):
        if p.workflow_name not in ("newLease", "renewal") or not p.created_at:
            continue
        for look in [0, *range(3, forecast.LOOKS + 1)]:
            then = now - forecast.STEP * look * DAY
            first = min(signed[p.id], default=None)
            if (time(p.created_at) > then or (p.end_date and time(p.end_date) <= then)
                    or (first and first <= then)):
                continue
            ago = [min(((then - e) / DAY for e in events[p.id, k] if e and e <= then), default=None)
                   for k in forecast.EVENTS]
            want[p.id, look] = (
                bool(first and first <= then + 30 * DAY) if look else None, int(p.workflow_name == "renewal"),
                _grade((then - time(p.created_at)) / DAY, forecast.AGES), *[_grade(a, forecast.RECENT) for a in ago])
    got = forecast.described(t, CTX.as_of_col()).collect()
    assert len(got) == len(want) > 100
    assert {(r.party_id, r.look): tuple(r)[2:] for r in got} == want


def test_later_rows_and_changed_states_do_not_matter(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    before = {tuple(r) for r in forecast.signing_forecast(spark, source, CTX).collect()}
    for name in READ:
        rows = Tables(spark, source).raw(name).filter(F.col("created_at") <= CTX.as_of_col())
        if name in ("leasing_party", "party_task"):
            rows = rows.withColumn("state", F.lit("Canceled")).withColumn("metadata", F.lit("{}"))
        rows.repartition(3, "created_at").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {tuple(r) for r in forecast.signing_forecast(spark, str(tmp_path), CTX).collect()} == before


def test_better_than_one_rate_for_all(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    chance = {r.party_id: r.probability for r in forecast.signing_forecast(spark, source, CTX).collect()}
    soon = CTX.as_of_col() + F.expr("INTERVAL 30 DAYS")
    signed = {r.party_id for r in Tables(spark, source).lease_contract.filter(
        (F.col("status") == "executed") & (F.col("sign_date") <= soon)).collect()} & chance.keys()
    rate = len(signed) / len(chance)
    loss = -sum(math.log(p if k in signed else 1 - p) for k, p in chance.items()) / len(chance)
    assert len(chance) > 1000
    assert loss < 0.7 * -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))


def test_without_history(spark):
    intercept, weights = forecast.fit([])
    assert abs(intercept) < 1e-9 and all((w == 0).all() for w in weights)
    assert [len(w) for w in weights] == list(forecast.SIZES)
