"""Inventory, daily snapshots and occupancy.

inventory_facts classifies every unit; inventory_snapshot stamps those facts
with the tenant-local report day; the history keeps one row per unit and
report day and is upserted one day at a time, rewriting only the touched day
partition. The daily and monthly unit counts and the occupancy ratios are
plain grouped aggregates over the history, so their cost grows with units
times days and partitions by property and day.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leasemart.context import DEFAULT_CONTEXT, RunContext, shared_folder, utc_session
from leasemart.functions.timecols import local_date
from leasemart.plans import base
from leasemart.sources.sinks import merge_partitions, publish_swap
from leasemart.sources.tables import Tables

# Unit states per state class; any other state is classed ERROR.
STATE_CLASSES = {
    "DOM": ("admin", "down", "excluded", "model"),
    "Occupied": ("occupied",),
    "Notice": ("occupiedNotice",),
    "Reserved": ("occupiedNoticeReserved", "vacantMakeReadyReserved", "vacantReadyReserved"),
    "Vacant": ("vacantReady", "vacantMakeReady"),
}
OCCUPIED_STATES = ("occupied", "occupiedNotice", "occupiedNoticeReserved")
NOTICE_STATES = ("occupiedNotice", "occupiedNoticeReserved")
RESERVED_STATES = STATE_CLASSES["Reserved"]

HISTORY_KEYS = ("inventory_id", "report_date")
SNAPSHOT_COLUMNS = (
    "snapshot_key", "report_date", "inventory_id", "property_id", "state", "state_class",
    "currently_occupied", "monthly_rent", "hold_start", "days_in_state", "earliest_quoted_start",
)


def state_class(state: Column) -> Column:
    c = F.lit("ERROR")
    for label, states in reversed(list(STATE_CLASSES.items())):
        c = F.when(state.isin(*states), F.lit(label)).otherwise(c)
    return c


def inventory_frame(t: Tables, ctx: RunContext) -> DataFrame:
    """One row per inventory item with its class, rent, earliest open hold,
    child count and day counts at ``ctx.as_of`` in the item's local zone."""
    inv = base.with_zone(t.unit_inventory, t, "property_id", ctx)
    holds = (t.unit_hold.filter(F.col("end_date").isNull())
             .groupBy("inventory_id").agg(F.min("start_date").alias("hold_start")))
    children = (t.unit_inventory.filter(F.col("parent_inventory").isNotNull())
                .groupBy(F.col("parent_inventory").alias("inventory_id"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    df = (inv.withColumnRenamed("id", "inventory_id")
          .join(holds, "inventory_id", "left")
          .join(children, "inventory_id", "left"))
    cls = state_class(F.col("state"))
    today = local_date(ctx.as_of_col(), F.col("zone"))
    amen = F.col("amenity_price")
    return df.select(
        "inventory_id", "property_id", "state", cls.alias("state_class"),
        F.when(cls != "ERROR", F.col("state").isin(*OCCUPIED_STATES)).alias("currently_occupied"),
        F.when(cls != "ERROR", cls.isin("Occupied", "Reserved")).alias("occupied_or_reserved"),
        F.when(amen >= 0, F.col("base_price_monthly") + amen).cast("decimal(12,2)")
        .alias("monthly_rent"),
        "hold_start",
        F.coalesce(F.col("n_children"), F.lit(0)).cast("bigint").alias("n_children"),
        F.datediff(today, local_date(F.col("state_start_date"), F.col("zone")))
        .alias("days_in_state"),
        F.datediff(today, local_date(F.col("hold_start"), F.col("zone"))).alias("days_on_hold"),
    )


def inventory_facts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per inventory item: state class (DOM, Occupied, Notice, Reserved, Vacant
    or ERROR), occupancy flags, monthly rent with amenities (NULL for a missing
    or negative amenity price), earliest open hold, number of child items, and
    days in state and on hold up to the run day in the item's local zone."""
    utc_session(spark)
    return inventory_frame(Tables(spark, root), ctx)


def report_date(ctx: RunContext) -> Column:
    """The run day in the tenant's zone."""
    return local_date(ctx.as_of_col(), F.lit(ctx.tenant_zone))


def snapshot_frame(t: Tables, ctx: RunContext) -> DataFrame:
    facts = inventory_frame(t, ctx)
    quoted = (t.lease_quote.filter(F.col("published_quote_data").isNotNull())
              .groupBy("inventory_id")
              .agg(F.min("lease_start_date").alias("earliest_quoted_start")))
    day = report_date(ctx)
    df = facts.join(quoted, "inventory_id", "left").withColumn("report_date", day)
    key = F.concat_ws("|", F.col("inventory_id"), F.date_format("report_date", "yyyy-MM-dd"))
    return df.withColumn("snapshot_key", key).select(*SNAPSHOT_COLUMNS)


def inventory_snapshot(spark: SparkSession, root: str,
                       ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per inventory item for the run day: the item's core facts, the
    tenant-local report date, the earliest quoted lease start, and a key that
    is equal exactly for equal (item, report date)."""
    utc_session(spark)
    return snapshot_frame(Tables(spark, root), ctx)


def upsert_history(spark: SparkSession, root: str, history_path: str,
                   run_instants: Iterable[dt.datetime], tenant_zone: str) -> DataFrame:
    """Merge the snapshot of each run instant, in the given order, into the
    history at ``history_path`` (Parquet partitioned by report_date).

    Each merge rewrites only its own report day; rows of other days stay,
    and rerunning a day, or restarting after a stop, gives the same history.
    """
    utc_session(spark)
    t = Tables(spark, root)
    for instant in run_instants:
        snap = snapshot_frame(t, RunContext(as_of=instant, tenant_zone=tenant_zone))
        merge_partitions(spark, snap, history_path, HISTORY_KEYS, "report_date")
    return read_history(spark, history_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    h = spark.read.parquet(history_path)
    return h.withColumn("report_date", F.col("report_date").cast("date")).select(*SNAPSHOT_COLUMNS)


def default_runs(ctx: RunContext) -> list[dt.datetime]:
    """The example run sequence: the three days up to the run day, out of
    order, with one day run twice."""
    a = ctx.as_of
    return [a - dt.timedelta(days=2), a, a - dt.timedelta(days=1), a - dt.timedelta(days=2)]


def history_folder(spark: SparkSession, name: str = "inventory_history") -> str:
    """A new folder for a history under the cluster's shared checkpoint folder."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def inventory_history_upsert(spark: SparkSession, root: str,
                             ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The history after merging the snapshots of the example run sequence
    into a new, empty history table."""
    return upsert_history(spark, root, history_folder(spark), default_runs(ctx), ctx.tenant_zone)


def daily_stats_from(history: DataFrame, inventory: DataFrame, ctx: RunContext) -> DataFrame:
    """Per property and report date: unit counts by class and flag, and
    notices and reservations falling due within 30 and 60 days of the run."""
    units = (inventory.filter((F.col("type") == "unit") & ~F.col("inactive"))
             .select(F.col("id").alias("inventory_id"), "availability_date"))
    df = history.join(units, "inventory_id")
    now = ctx.as_of_col()

    def due(states, days):
        return F.count_if(F.col("state").isin(*states)
                          & (F.col("availability_date") < now + F.expr(f"INTERVAL {days} DAYS")))

    def n(cond):
        return F.count_if(cond)

    cls = F.col("state_class")
    return df.groupBy("property_id", "report_date").agg(
        F.count(F.lit(1)).alias("units"),
        n(cls == "DOM").alias("dom"),
        n(cls == "Occupied").alias("occupied"),
        n(cls == "Notice").alias("notice"),
        n(cls == "Reserved").alias("reserved"),
        n(cls == "Vacant").alias("vacant"),
        n(cls == "ERROR").alias("error"),
        n(F.col("currently_occupied")).alias("currently_occupied"),
        n(F.col("hold_start").isNotNull()).alias("held"),
        due(NOTICE_STATES, 31).alias("notice_30"),
        due(NOTICE_STATES, 61).alias("notice_60"),
        due(RESERVED_STATES, 31).alias("reserved_30"),
        due(RESERVED_STATES, 61).alias("reserved_60"),
        n((F.col("state") == "vacantReady") & F.col("hold_start").isNull()).alias("rentable_now"),
    )


def daily_unit_stats(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT,
                     publish_as: str | None = "daily_unit_stats") -> DataFrame:
    """Daily unit counts over the example history, published by building a new
    version and then swapping the catalog view ``publish_as`` to it."""
    history = inventory_history_upsert(spark, root, ctx)
    stats = daily_stats_from(history, Tables(spark, root).unit_inventory, ctx)
    return publish_swap(stats, publish_as) if publish_as else stats


MONTHLY_MEASURES = ("units", "dom", "occupied", "currently_occupied", "notice_30",
                    "reserved_30", "rentable_now")


def monthly_stats_from(daily: DataFrame) -> DataFrame:
    """Per property and month: the daily counts averaged over the month's report days."""
    return (daily.withColumn("month", F.trunc("report_date", "month"))
            .groupBy("property_id", "month")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 *[F.avg(c).cast("double").alias(c) for c in MONTHLY_MEASURES]))


def monthly_unit_stats(spark: SparkSession, root: str,
                       ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Monthly means of the daily unit counts over the example history."""
    return monthly_stats_from(daily_unit_stats(spark, root, ctx, publish_as=None))


def occupancy_from(daily: DataFrame) -> DataFrame:
    """Occupancy and 30/60-day forecasts over units not down or models; 0
    when nothing is occupied or no unit is rentable; watch list below 95%."""
    base_units = F.col("units") - F.col("dom")
    occ = F.col("currently_occupied")

    def ratio(num: Column) -> Column:
        return F.when((occ == 0) | (base_units <= 0), F.lit(0.0)).otherwise(
            num.cast("double") / base_units)

    occupancy = ratio(occ)
    return daily.select(
        "property_id", "report_date",
        occupancy.alias("occupancy"),
        ratio(occ - F.col("notice_30") + F.col("reserved_30")).alias("forecast_30"),
        ratio(occ - F.col("notice_60") + F.col("reserved_60")).alias("forecast_60"),
        (occupancy < 0.95).alias("watch_list"),
    )


def daily_occupancy(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per property and report date of the example history: occupancy, the
    30- and 60-day forecasts and the watch-list flag."""
    return occupancy_from(daily_unit_stats(spark, root, ctx, publish_as=None))


def dates_from(history: DataFrame) -> DataFrame:
    """Number the distinct report dates, oldest first.

    The distinct dates are reduced map-side before the numbering window, so
    the single ordered partition holds one row per day, never the history.
    """
    days = history.select("report_date").distinct()
    w = F.row_number().over(Window.orderBy("report_date"))
    return days.select("report_date", w.cast("int").alias("seq"),
                       F.date_format("report_date", "yyyy-DDD").alias("label"))


def snapshot_dates(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The distinct report dates of the example history, numbered oldest first,
    with a yyyy-DDD label."""
    return dates_from(inventory_history_upsert(spark, root, ctx))
