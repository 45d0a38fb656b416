"""Each job against its reference SQL, on a scale-factor table set and on the
small set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same, duck
from leasemart.context import DEFAULT_CONTEXT
from leasemart.plans.reference_sql import available, reference_sql

# job name -> module under leasemart.plans that defines it
JOBS = {
    "party_milestones": "funnel", "lead_scores": "funnel", "funnel_daily": "funnel",
    "funnel_monthly": "funnel", "conversion_rates": "funnel", "sales_cycle": "funnel",
    "sales_stages": "funnel", "reporting_months": "funnel",
    "party_communication_links": "comms", "call_outcomes": "comms",
    "call_duration_seconds": "comms", "local_event_times": "comms",
    "party_channel_mix": "comms", "previous_message_gap": "comms",
    "latest_comm_by_group": "comms", "response_times": "comms", "working_minutes": "comms",
    "person_contacts": "people", "audience_new_comm": "people",
    "audience_no_response": "people", "audience_open_future_move_in": "people",
    "audience_tours": "people", "tour_facts": "people", "task_facts": "people",
    "earliest_tour_per_party": "people", "boundary_differences": "people",
    "quote_terms": "leases", "quote_facts": "leases", "open_hold_per_unit": "leases",
    "recurring_charges": "leases", "one_time_charges": "leases", "concessions": "leases",
    "lease_charge_lookup": "leases", "screening_decision_asof": "leases",
    "lease_audit": "leases", "lease_compliance": "leases",
    "first_request_per_quote": "screening", "screening_details": "screening",
    "screening_latest": "screening", "screening_applicants": "screening",
    "applicant_types": "screening", "person_screening_history": "screening",
    "applicant_member_match": "screening", "screening_criteria_results": "screening",
    "party_quote_change_flags": "screening", "merged_party_roots": "parties",
    "inventory_facts": "inventory", "inventory_snapshot": "inventory",
    "key_checks": "quality", "ingest_communications": "ingest", "ingest_parties": "ingest",
    "property_dim": "dims", "owner_history": "calls", "owner_at_call_time": "calls",
    "screening_turnaround": "screening", "date_dimension": "dims",
    "import_marketing_spend": "marketing", "marketing_spend_monthly": "marketing",
    "marketing_roi": "marketing", "agent_scorecard": "agents", "tour_scores": "people",
    "contact_identities": "people", "lease_noncompliance": "leases",
    "three_day_compliance": "leases", "tour_open_holds": "people", "user_roles": "access",
    "team_dim": "access", "user_dim": "access", "user_property_access": "access",
    "team_property_campaigns": "access", "source_list": "marketing", "person_applications": "screening",
    "rent_roll": "rents", "lease_facts": "leases",
}


def job(name):
    return getattr(importlib.import_module(f"leasemart.plans.{JOBS[name]}"), name)


def test_every_reference_sql_has_a_job():
    helpers = {"funnel_daily_reportable", "lease_deposits"}
    assert set(available()) - helpers <= set(JOBS)


@pytest.fixture(scope="module")
def cons(data_dir):
    roots = {"sf0.01": os.path.join(data_dir, "sf0.01"), "odd": os.path.join(data_dir, "odd")}
    return {k: (v, duck(v)) for k, v in roots.items()}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, cons, name, table_set):
    root, con = cons[table_set]
    df = job(name)(spark, root, DEFAULT_CONTEXT)
    assert_same(df, con, reference_sql(name, DEFAULT_CONTEXT), f"{name}@{table_set}")
