"""Plan shape: filters reach the Parquet scan and scans read only the columns
a job uses."""

from __future__ import annotations

import re

import pytest

from leasemart.context import written
from leasemart.operators import temporal
from leasemart.plans import calls, comms, forecast, leases, people, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch):
    """The plans of all rows that a job writes before its result, then of the result."""
    seen = []

    def noted(df, name):
        seen.append(_plan(df))
        return written(df, name)

    for module in (temporal, comms, forecast, leases):
        monkeypatch.setattr(module, "written", noted)

    def of(job, *args):
        seen.clear()
        result = _plan(job(*args))
        return [*seen, result]

    return of


def scans(plans, table):
    return [line for plan in plans for line in plan.splitlines() if "Scan parquet" in line and f"{table}.parquet" in line]


def test_call_filter_reaches_the_message_scan(spark, sf001, plans):
    for job in (calls.call_facts, comms.call_duration_seconds):
        assert any("EqualTo(type,Call)" in line for line in scans(plans(job, spark, sf001), "communication_log"))


def test_previous_messages_and_response_times_read_the_log_once(spark, sf001, plans):
    assert len(scans(plans(comms.previous_message_gap, spark, sf001), "communication_log")) == 1
    assert len(scans(plans(comms.response_times, spark, sf001), "communication_log")) == 1


def test_lease_facts_parse_leases_once(spark, sf001, plans):
    seen = plans(leases.lease_facts, spark, sf001)
    assert len(scans(seen, "lease_contract")) == 1
    assert all(1 <= len(scans(seen, name)) <= 2 for name in ("lease_quote", "screening_request", "screening_response"))


def test_forecast_reads_the_log_once(spark, sf001, plans):
    assert len(scans(plans(forecast.signing_forecast, spark, sf001), "communication_log")) == 1


def test_raw_message_text_is_never_shuffled(spark, sf001, plans):
    """Below every exchange, the payload is parsed already."""
    for job in (comms.call_outcomes, comms.call_duration_seconds, comms.latest_comm_by_group, comms.response_times,
                calls.communication_facts, quality.key_checks):
        for plan in plans(job, spark, sf001):
            for line in plan.splitlines():
                if "partial_first(" in line or "partial_count" in line:  # what goes into the exchange above it
                    assert not re.search(r"partial_first\(message#|keys=[^]]*message#", line), (job, line)


def test_message_scan_reads_only_used_columns(spark, sf001):
    plan = _plan(comms.party_communication_links(spark, sf001))
    schemas = [line.split("ReadSchema: ")[-1] for line in plan.splitlines()
               if "communication_log" in line and "ReadSchema: " in line]
    assert schemas and all("parties" in s and "message" not in s for s in schemas)


def test_audiences_scan_only_the_days_they_need(spark, sf001, plans):
    for job in (people.audience_new_comm, people.audience_open_future_move_in):
        assert all("GreaterThanOrEqual(created_a" in line for line in scans(plans(job, spark, sf001), "communication_log"))
