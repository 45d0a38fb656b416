"""Tenant refresh: rebuild every reporting table for one tenant and run time.

The tables are written in dependency order -- dimensions, then fact tables,
then the reports that roll them up -- each as Parquet under a new folder for
the run, so a reader never sees a half-written run and nothing of an earlier
run is touched. Each job is written against the raw tables, so a table that
fails can be rebuilt alone. Within a run, messages, tasks, parties and
screening responses are freed of repeated rows, parsed and written once, and
every job reads them from there. The party milestones, which most funnel tables
share, are persisted once and reused by Spark's cache manager.

After the tables, the day's inventory snapshot is merged into the inventory
history (rewriting only the run day's partition) and the history's report
dates are renumbered. A run that stops part-way is rerun as a whole into a
new folder; the history merge of a day is idempotent, so the rerun leaves the
history as one complete run would.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, shared_folder, utc_session, written
from leasemart.plans import (
    access, agents, base, calls, comms, dims, forecast, funnel, inventory, leases, marketing, party_facts, people,
    rents, screening,
)
from leasemart.plans.funnel import party_milestones_frame
from leasemart.sources.sinks import write_bucketed
from leasemart.sources.tables import SCHEMAS, SharedRoot, Tables

Job = Callable[[SparkSession, str, RunContext], DataFrame]

# Tables of one refresh, in the order they are built. Those drawn from the
# inventory history follow once the day has been merged into it.
REFRESH_ORDER: list[tuple[str, Job]] = [
    ("property_dim", dims.property_dim),
    ("date_dimension", dims.date_dimension),
    ("user_roles", access.user_roles),
    ("team_dim", access.team_dim),
    ("user_dim", access.user_dim),
    ("user_property_access", access.user_property_access),
    ("team_property_campaigns", access.team_property_campaigns),
    ("source_list", marketing.source_list),
    ("owner_history", calls.owner_history),
    ("party_milestones", funnel.party_milestones),
    ("lead_scores", funnel.lead_scores),
    ("communication_facts", calls.communication_facts),
    ("call_facts", calls.call_facts),
    ("owner_at_call_time", calls.owner_at_call_time),
    ("response_times", comms.response_times),
    ("latest_comm_by_group", comms.latest_comm_by_group),
    ("party_channel_mix", comms.party_channel_mix),
    ("tour_facts", people.tour_facts),
    ("tour_scores", people.tour_scores),
    ("tour_open_holds", people.tour_open_holds),
    ("task_facts", people.task_facts),
    ("person_contacts", people.person_contacts),
    ("contact_identities", people.contact_identities),
    ("quote_terms", leases.quote_terms),
    ("quote_facts", leases.quote_facts),
    ("open_hold_per_unit", leases.open_hold_per_unit),
    ("recurring_charges", leases.recurring_charges),
    ("one_time_charges", leases.one_time_charges),
    ("concessions", leases.concessions),
    ("lease_charge_lookup", leases.lease_charge_lookup),
    ("screening_decision_asof", leases.screening_decision_asof),
    ("lease_audit", leases.lease_audit),
    ("lease_compliance", leases.lease_compliance),
    ("lease_noncompliance", leases.lease_noncompliance),
    ("three_day_compliance", leases.three_day_compliance),
    ("lease_facts", leases.lease_facts),
    ("screening_details", screening.screening_details),
    ("screening_latest", screening.screening_latest),
    ("screening_applicants", screening.screening_applicants),
    ("applicant_types", screening.applicant_types),
    ("person_screening_history", screening.person_screening_history),
    ("screening_turnaround", screening.screening_turnaround),
    ("person_applications", screening.person_applications),
    ("party_facts", party_facts.party_facts),
    ("active_lease_party_facts", party_facts.active_lease_party_facts),
    ("active_lease_by_unit", party_facts.active_lease_by_unit),
    ("tour_event_export", party_facts.tour_event_export),
    ("audience_new_comm", people.audience_new_comm),
    ("audience_no_response", people.audience_no_response),
    ("audience_open_future_move_in", people.audience_open_future_move_in),
    ("audience_tours", people.audience_tours),
    ("inventory_facts", inventory.inventory_facts),
    ("rent_roll", rents.rent_roll),
    ("funnel_daily", funnel.funnel_daily),
    ("funnel_monthly", funnel.funnel_monthly),
    ("conversion_rates", funnel.conversion_rates),
    ("sales_cycle", funnel.sales_cycle),
    ("sales_stages", funnel.sales_stages),
    ("reporting_months", funnel.reporting_months),
    ("import_marketing_spend", marketing.import_marketing_spend),
    ("marketing_spend_monthly", marketing.marketing_spend_monthly),
    ("marketing_roi", marketing.marketing_roi),
    ("agent_scorecard", agents.agent_scorecard),
    ("signing_forecast", forecast.signing_forecast),
]

# Tables with one row per party. They are bucketed by it, so reports that join
# them shuffle nothing.
PARTY_TABLES = ("party_milestones", "lead_scores", "party_channel_mix", "party_facts", "active_lease_party_facts")


def with_shared_inputs(spark: SparkSession, root: str) -> SharedRoot:
    """``root`` with the inputs that most tables read, each prepared and written once."""
    t = Tables(spark, root)
    shared = {
        "messages": written(base.parsed_messages(t.communication_log), "messages"),
        "tasks": written(base.tasks(t), "tasks"),
        "parties": written(base.parties(t), "parties"),
        "responses": written(screening.responses(t), "responses"),
    }
    for table, parsed in (("communication_log", "messages"), ("party_task", "tasks")):
        shared[table] = shared[parsed].select(*SCHEMAS[table].names)
    return SharedRoot(root, shared)


def refresh_tenant(spark: SparkSession, root: str, out_root: str, history_path: str,
                   ctx: RunContext = DEFAULT_CONTEXT,
                   tables: list[tuple[str, Job]] | None = None,
                   regions: DataFrame | None = None, sources: DataFrame | None = None) -> DataFrame:
    """Build every table of ``tables`` (default: all) from the raw tables at
    ``root`` into a new run folder under ``out_root``, merge the run day's
    inventory snapshot into the history at ``history_path``, write the reports
    drawn from the history, and return one row per table written: name, path and row count.

    ``regions`` (name, legal_name, region) and ``sources`` (source, category)
    are the tenant's own mappings; with them, property_regions and
    source_translation are written, too. The tables of PARTY_TABLES are also
    catalog tables, named <table>__<run>.
    """
    utc_session(spark)
    stamp = ctx.as_of_utc.strftime("%Y%m%dT%H%M%S")
    run = f"{stamp}-{uuid.uuid4().hex[:8]}"
    run_dir = os.path.join(out_root.rstrip("/"), f"run={run}")
    tables = list(tables or REFRESH_ORDER)
    if regions is not None:
        tables.append(("property_regions", lambda s, r, c: dims.property_regions(s, r, regions, c)))
    if sources is not None:
        tables.append(("source_translation", lambda s, r, c: dims.source_translation(s, r, sources, c)))
    root = with_shared_inputs(spark, root)
    done = []
    # party milestones feed most funnel tables and party_facts; persisted once,
    # Spark's cache manager substitutes them into every later plan that builds
    # the same frame (one row per party, so the cache stays small)
    shared = [party_milestones_frame(Tables(spark, root), ctx).persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for name, job in tables:
            path = f"{run_dir}/{name}"
            if name in PARTY_TABLES:
                write_bucketed(job(spark, root, ctx), path, f"{name}__{run.replace('-', '_')}", "party_id")
            else:
                job(spark, root, ctx).write.mode("errorifexists").parquet(path)
            done.append((name, path))
    finally:
        for df in shared:
            df.unpersist()
    history = inventory.upsert_history(spark, root, history_path, [ctx.as_of], ctx.tenant_zone)
    done.append(("inventory_history", history_path))

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        done.append((name, path))
        return spark.read.schema(df.schema).parquet(path)

    write("snapshot_dates", inventory.dates_from(history))
    daily = write("daily_unit_stats",
                  inventory.daily_stats_from(history, Tables(spark, root).unit_inventory, ctx))
    write("monthly_unit_stats", inventory.monthly_stats_from(daily))
    write("daily_occupancy", inventory.occupancy_from(daily))
    counts = [spark.read.parquet(p).groupBy().count().select(
        F.lit(n).alias("table_name"), F.lit(p).alias("path"), F.col("count").alias("row_count"))
        for n, p in done]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("run_at", F.lit(ctx.as_of_utc).cast("timestamp"))


def tenant_refresh(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT,
                   regions: DataFrame | None = None, sources: DataFrame | None = None) -> DataFrame:
    """A full refresh of the example run into a new folder under the cluster's
    shared checkpoint folder, with a new inventory history."""
    base_dir = os.path.join(shared_folder(spark), f"tenant-refresh-{uuid.uuid4().hex[:12]}")
    return refresh_tenant(spark, root, f"{base_dir}/tables", f"{base_dir}/inventory_history", ctx,
                          regions=regions, sources=sources)
