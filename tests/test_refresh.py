"""Tenant refresh: tables written in order into a new run folder, with the
history merge repeatable."""

from __future__ import annotations

import os
import tempfile

from compare import rows_of_spark
from leasemart.context import DEFAULT_CONTEXT
from leasemart.plans import dims, funnel
from leasemart.plans.refresh import REFRESH_ORDER, refresh_tenant, tenant_refresh, with_shared_inputs


def test_refresh_writes_each_table_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="refresh-")
    hist = os.path.join(out, "history")
    jobs = [("property_dim", dims.property_dim), ("party_milestones", funnel.party_milestones)]
    first = {r.table_name: r.row_count for r in
             refresh_tenant(spark, sf001, os.path.join(out, "t"), hist, DEFAULT_CONTEXT, jobs).collect()}
    assert first["party_milestones"] == funnel.party_milestones(spark, sf001).count()
    assert first["property_dim"] == dims.property_dim(spark, sf001).count()
    # a second run of the same day goes to its own folder and leaves the
    # history as one run would
    again = {r.table_name: r.row_count for r in
             refresh_tenant(spark, sf001, os.path.join(out, "t"), hist, DEFAULT_CONTEXT, jobs).collect()}
    assert again == first
    assert len(os.listdir(os.path.join(out, "t"))) == 2
    assert first["snapshot_dates"] == 1


def test_shared_inputs_give_the_same_tables_without_the_raw_log(spark, odd):
    root, jobs = with_shared_inputs(spark, odd), dict(REFRESH_ORDER)
    for name in ("communication_facts", "call_facts", "response_times", "latest_comm_by_group", "party_channel_mix",
                 "tour_scores", "task_facts", "screening_details", "party_facts"):
        got = jobs[name](spark, root, DEFAULT_CONTEXT)
        assert rows_of_spark(got) == rows_of_spark(jobs[name](spark, odd, DEFAULT_CONTEXT)), name
        assert not [f for f in got.inputFiles() if "communication_log" in f or "party_task" in f], name


def test_refresh_order_builds_inputs_first():
    names = [n for n, _ in REFRESH_ORDER]
    assert len(names) == len(set(names))
    assert names.index("party_milestones") < names.index("funnel_daily") < names.index("funnel_monthly")
    assert names.index("party_facts") > names.index("lead_scores")


def test_refresh_writes_the_mapped_tables_and_buckets_party_tables(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="refresh-")
    regions = spark.createDataFrame([("x", "X", "North")], "name string, legal_name string, region string")
    sources = spark.createDataFrame([("Zillow", "Internet")], "source string, category string")
    jobs = [("party_milestones", funnel.party_milestones), ("lead_scores", funnel.lead_scores)]
    rows = {r.table_name: r for r in refresh_tenant(
        spark, root, out, os.path.join(out, "history"), DEFAULT_CONTEXT, jobs, regions, sources).collect()}
    assert rows["property_regions"].row_count == dims.property_regions(spark, root, regions).count() > 0
    assert rows["source_translation"].row_count > 0
    run = os.path.basename(os.path.dirname(rows["lead_scores"].path)).removeprefix("run=").replace("-", "_")
    both = spark.table(f"party_milestones__{run}").hint("merge").join(spark.table(f"lead_scores__{run}"), "party_id")
    assert "Exchange" not in both._jdf.queryExecution().executedPlan().toString()
    assert both.count() == rows["lead_scores"].row_count


def test_full_refresh_writes_every_table(spark, data_dir):
    rows = {r.table_name: r.row_count for r in
            tenant_refresh(spark, os.path.join(data_dir, "sf0.001")).collect()}
    from_history = {"inventory_history", "snapshot_dates", "daily_unit_stats", "monthly_unit_stats",
                    "daily_occupancy"}
    assert set(rows) == {n for n, _ in REFRESH_ORDER} | from_history
    assert not {"property_regions", "source_translation"} & set(rows)  # no mappings were given
    assert rows["party_facts"] == rows["party_milestones"] > 0
    assert rows["daily_unit_stats"] == rows["daily_occupancy"] > 0
