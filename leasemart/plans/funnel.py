"""Sales funnel: party milestones, daily funnel rows, monthly KPIs and scores.

The chain is party -> party-day -> property-month. Every input is reduced to
one row per party with an aggregate before it is joined, so each join is
party-keyed and one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions.timecols import local_date, local_time
from leasemart.operators.picks import first_per_key
from leasemart.plans import base
from leasemart.sources.tables import Tables

# Close reasons that make a closed party non-reportable (codes match exactly).
NON_REPORTABLE_REASONS = (
    "NO_MEMBERS", "MARKED_AS_SPAM", "ALREADY_A_RESIDENT", "BLOCKED_CONTACT",
    "CLOSED_DURING_IMPORT", "INITIAL_HANGUP", "NOT_LEASING_BUSINESS",
)

# Sales-stage labels in order, and the party states that map onto them.
SALES_STAGES = (
    "1-Prospect", "2-Contacts", "3-Tour/Quoted", "4-Applicant", "5-Leasing",
    "6-Future Resident", "7-Resident",
)
STATE_TO_STAGE = {
    "Contact": "1-Prospect", "Lead": "2-Contacts", "Prospect": "3-Tour/Quoted",
    "Applicant": "4-Applicant", "Lease": "5-Leasing", "FutureResident": "6-Future Resident",
    "Resident": "7-Resident", "MovingOut": "7-Resident",
}

FUNNEL_START = "2016-01-01"


def first_completed_tours(t: Tables, order: str = "created_at") -> DataFrame:
    """Per party, the first completed APPOINTMENT with result COMPLETE, by
    ``order`` (creation by default; ``tour_start`` orders by tour time)."""
    done = base.tours(t).filter(
        (F.col("state") == "Completed") & (F.col("appointment_result") == "COMPLETE")
    )
    return first_per_key(done, "party_id", [order, "id"],
                         carry=["id", "tour_end", "created_at"]).withColumnRenamed(
        "id", "first_tour_id")


def party_milestones_frame(t: Tables, ctx: RunContext = DEFAULT_CONTEXT,
                           workflows: tuple[str, ...] | None = None,
                           tour_order: str = "created_at",
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """Milestones of newLease and renewal parties, or of the parties of
    ``workflows``; the first tour is picked by ``tour_order``. ``carry`` names
    further columns of the party to keep."""
    if workflows is None:
        p = base.lease_parties(t, ctx)
    else:
        p = base.with_zone(base.parties(t).filter(F.col("workflow_name").isin(*workflows)),
                           t, "assigned_property_id", ctx)
    tour = first_completed_tours(t, tour_order).select("party_id", "first_tour_id", "tour_end")
    signed = (t.lease_contract.filter(F.col("status") == "executed")
              .groupBy("party_id").agg(F.min("sign_date").alias("signed_at")))
    close_reason = F.when(F.col("end_date").isNotNull(),
                          F.coalesce(F.col("archive_reason_id"), F.col("close_reason_id")))
    df = (p.join(tour, p["id"] == tour["party_id"], "left").drop("party_id")
          .join(signed, p["id"] == signed["party_id"], "left").drop("party_id"))
    created_local = local_time(F.coalesce(F.col("first_contacted_at"), F.col("created_at")),
                               F.col("zone"))
    df = df.select(
        F.col("id").alias("party_id"),
        F.col("assigned_property_id").alias("property_id"),
        "workflow_name",
        created_local.alias("created_local"),
        close_reason.alias("close_reason"),
        F.col("end_date"), F.col("merged_with"),
        local_time(F.col("tour_end"), F.col("zone")).alias("first_tour_local"),
        local_time(F.col("signed_at"), F.col("zone")).alias("signed_local"),
        "zone", "close_reason_id", "move_in_time", "cash_available", *carry,
    )
    reportable = ~(
        F.col("end_date").isNotNull()
        & (F.col("merged_with").isNotNull()
           | F.coalesce(F.col("close_reason").isin(*NON_REPORTABLE_REASONS), F.lit(False)))
    )
    days = F.date_diff(F.to_date("signed_local"), F.to_date("created_local")) + 1
    return df.withColumn("reportable", reportable).withColumn("days_to_close", days.cast("int"))


def party_milestones(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per newLease or renewal party: local creation, close reason, reportable
    flag, first completed tour, signing and days to close (inclusive)."""
    utc_session(spark)
    df = party_milestones_frame(Tables(spark, root), ctx)
    return df.select("party_id", "property_id", "workflow_name", "created_local", "close_reason",
                     "reportable", "first_tour_local", "signed_local", "days_to_close")


def lead_scores(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Lead score and qualified flag per newLease or renewal party.

    Hot means move-in within four weeks with cash available. A tour more than
    28 days after creation scores bronze (Unqualified if the party closed as
    unable to afford); an earlier tour scores gold when hot, else silver.
    Without a tour: silver if hot, Unqualified if unable to afford, bronze with
    cash and a known move-in, else prospect.
    """
    utc_session(spark)
    return lead_score_frame(party_milestones_frame(Tables(spark, root), ctx))


def lead_score_frame(m: DataFrame) -> DataFrame:
    """party_id, lead_score and qualified from party milestones."""

    def eq(c, v):
        return F.coalesce(F.col(c) == v, F.lit(False))

    hot = eq("move_in_time", "NEXT_4_WEEKS") & eq("cash_available", "YES")
    cant = eq("close_reason_id", "CANT_AFFORD")
    gap = F.date_diff(F.to_date("first_tour_local"), F.to_date("created_local"))
    toured = F.col("first_tour_local").isNotNull()
    known_move_in = F.col("move_in_time").isNotNull() & (F.col("move_in_time") != "I_DONT_KNOW")
    score = (
        F.when(toured & (gap > 28), F.when(cant, "Unqualified").otherwise("bronze"))
        .when(toured, F.when(hot, "gold").otherwise("silver"))
        .when(hot, "silver")
        .when(cant, "Unqualified")
        .when(eq("cash_available", "YES") & known_move_in, "bronze")
        .otherwise("prospect")
    )
    return m.select("party_id", score.alias("lead_score")).withColumn(
        "qualified", F.col("lead_score").isin("gold", "silver", "bronze"))


def funnel_daily_frame(t: Tables, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    m = party_milestones_frame(t, ctx)
    zones = m.select("party_id", "zone")
    booked = (base.tours(t).groupBy("party_id").agg(F.min("created_at").alias("booked_at")))
    applied = t.screening_request.groupBy("party_id").agg(F.min("created_at").alias("applied_at"))
    df = (m.join(booked, "party_id", "left").join(applied, "party_id", "left"))
    d_created = F.to_date("created_local")
    d_booked = local_date(F.col("booked_at"), F.col("zone"))
    d_toured = F.to_date("first_tour_local")
    d_applied = local_date(F.col("applied_at"), F.col("zone"))
    d_signed = F.to_date("signed_local")
    df = df.select(
        "party_id", "property_id", "reportable",
        d_created.alias("d_created"), d_booked.alias("d_booked"), d_toured.alias("d_toured"),
        d_applied.alias("d_applied"), d_signed.alias("d_signed"),
        F.when(F.col("signed_local").isNotNull(), F.col("days_to_close")).otherwise(0)
        .cast("int").alias("days_to_close"),
    )
    days = F.array_distinct(F.filter(
        F.array("d_created", "d_booked", "d_toured", "d_applied", "d_signed"),
        lambda d: d.isNotNull() & (d > F.lit(FUNNEL_START).cast("date")),
    ))
    rows = df.withColumn("day", F.explode(days))
    holds = (t.unit_hold.select("party_id", "start_date").join(zones, "party_id")
             .select("party_id", local_date(F.col("start_date"), F.col("zone")).alias("day"))
             .distinct().withColumn("_held", F.lit(1)))
    rows = rows.join(holds, ["party_id", "day"], "left")

    def flag(c):
        return F.coalesce((F.col(c) == F.col("day")).cast("int"), F.lit(0))

    return rows.select(
        "party_id", "property_id", "day",
        flag("d_created").alias("is_contact"),
        flag("d_booked").alias("is_tour_scheduled"),
        flag("d_toured").alias("is_toured"),
        flag("d_applied").alias("is_applied"),
        flag("d_signed").alias("is_signed"),
        F.coalesce(F.col("_held"), F.lit(0)).cast("int").alias("is_held"),
        "days_to_close", "reportable",
    )


def funnel_daily(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per party and milestone day (contact, tour booked, toured,
    applied, signed) after 2016-01-01, with 0/1 flags and a held flag."""
    utc_session(spark)
    return funnel_daily_frame(Tables(spark, root), ctx).drop("reportable")


def reporting_months_frame(t: Tables, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    m = party_milestones_frame(t, ctx)
    return m.select(F.trunc(F.to_date("created_local"), "month").alias("month")).distinct()


def reporting_months(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Months in which at least one newLease or renewal party was created."""
    utc_session(spark)
    return reporting_months_frame(Tables(spark, root), ctx)


def funnel_monthly_frame(t: Tables, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    d = funnel_daily_frame(t, ctx).withColumn("month", F.trunc("day", "month"))
    months = reporting_months_frame(t, ctx)
    d = d.join(months, "month", "left_semi")

    def rsum(c):
        return F.sum(F.when(F.col("reportable"), F.col(c)).otherwise(0)).cast("bigint")

    return d.groupBy("property_id", "month").agg(
        rsum("is_contact").alias("contacts"),
        rsum("is_tour_scheduled").alias("tours_scheduled"),
        rsum("is_toured").alias("tours"),
        rsum("is_applied").alias("applications"),
        rsum("is_signed").alias("signings"),
        F.avg("days_to_close").cast("double").alias("mean_days_to_close"),
        F.median("days_to_close").cast("double").alias("median_days_to_close"),
    )


def funnel_monthly(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per property and reporting month: funnel counts over reportable parties,
    and mean and median days to close over all party-days of the month."""
    utc_session(spark)
    return funnel_monthly_frame(Tables(spark, root), ctx)


def _safe_ratio(num: str, den: str):
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(
        F.col(num).cast("double") / F.col(den).cast("double"))


def conversion_rates(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per property and month: signings and tours per contact, signings per
    tour; 0 on a zero divisor. Events in a month, not cohorts."""
    utc_session(spark)
    fm = funnel_monthly_frame(Tables(spark, root), ctx)
    return fm.select(
        "property_id", "month",
        _safe_ratio("signings", "contacts").alias("lead_to_sign"),
        _safe_ratio("tours", "contacts").alias("lead_to_tour"),
        _safe_ratio("signings", "tours").alias("tour_to_sign"),
    )


def sales_cycle(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per property and signing month: mean, median and sample standard
    deviation of days from creation to signing; unsigned parties form a NULL month."""
    utc_session(spark)
    m = party_milestones_frame(Tables(spark, root), ctx)
    days = F.date_diff(F.to_date("signed_local"), F.to_date("created_local"))
    m = m.select("property_id", F.trunc(F.to_date("signed_local"), "month").alias("sign_month"),
                 days.alias("days"))
    return m.groupBy("property_id", "sign_month").agg(
        F.count(F.lit(1)).alias("n_parties"),
        F.avg("days").cast("double").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"),
        F.stddev_samp("days").cast("double").alias("stddev_days"),
    )


def sales_stages(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Party counts per property on the seven ordered sales-stage labels,
    empty stages kept as 0.

    One conditional aggregate per property (no join to a label spine), then
    the seven counts are unpivoted into rows.
    """
    utc_session(spark)
    p = Tables(spark, root).leasing_party
    stage = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in STATE_TO_STAGE.items() for x in kv]), F.col("state"))
    counts = p.groupBy(F.col("assigned_property_id").alias("property_id")).agg(
        *[F.sum((stage == s).cast("long")).alias(f"s{i}") for i, s in enumerate(SALES_STAGES)]
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias("parties"))
        for i, s in enumerate(SALES_STAGES)
    ]))
    return counts.select("property_id", rows.alias("r")).select("property_id", "r.*")
