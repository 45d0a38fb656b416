"""Wide per-party and per-unit fact tables built from the smaller reports.

party_facts puts one newLease or renewal party per row with its funnel
milestones, attribution, lead score, qualification answers, channel mix,
holds and latest screening result. Each part is an aggregate keyed by party
(map-side combined, so a party holding a large share of messages or holds is
reduced before the shuffle) and is joined to the party table on party_id.

active_lease_by_unit keeps, per unit, the latest lease of an activeLease
party, again as a keyed aggregate (max_by) rather than a window.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions.timecols import local_date, local_time
from leasemart.operators.ordering import numbered
from leasemart.operators.picks import current_record, first_per_key, last_per_key
from leasemart.plans import base
from leasemart.plans.comms import channel_mix_frame
from leasemart.plans.funnel import (
    NON_REPORTABLE_REASONS, first_completed_tours, lead_score_frame, party_milestones_frame,
)
from leasemart.plans.leases import term_months
from leasemart.plans.people import first_contacts
from leasemart.plans.screening import responses
from leasemart.sources.tables import Tables

# Close reasons of parties left out of the tour export: those that make a
# party non-reportable, plus parties closed as not for leasing.
EXPORT_DROPPED_REASONS = NON_REPORTABLE_REASONS + ("NOT_FOR_LEASING",)

# What a party's first contact channel is called in reports; all others are digital.
CHANNEL_LABELS = {"ContactEvent": "Walk-In", "Walk-in": "Walk-In", "Sms": "Phone", "Call": "Phone"}

# Bedrooms that a party may have asked for, as they stand in its answers.
BEDROOMS = ("STUDIO", "ONE", "TWO", "THREE", "FOUR")

# Answers to the question about the move-in time that give one.
MOVE_IN_TIMES = ("NEXT_4_WEEKS", "NEXT_2_MONTHS", "NEXT_4_MONTHS", "BEYOND_4_MONTHS")

# A party counts less in the sales forecast the more days have passed since its
# first contact: (days, weight if more have passed), most days first.
FORECAST_WEIGHTS = ((20, 0.25), (15, 0.5), (10, 0.75))

# Unit states that mean the resident has given notice.
NOTICE_STATES = ("occupiedNotice", "occupiedNoticeReserved")


def hold_counts(t: Tables) -> DataFrame:
    """Per party: holds ever placed, holds still open, the latest hold's unit,
    and whether a hold was ever placed by hand or automatically."""
    h = t.unit_hold
    counts = h.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("n_holds"),
        F.sum(F.col("end_date").isNull().cast("long")).alias("open_holds"),
        F.max_by("inventory_id", F.struct("start_date", "id")).alias("last_held_unit"),
        *(F.max(F.col("reason") == kind).alias(f"held_{kind}") for kind in ("manual", "automatic")),
    )
    return counts


def party_people(t: Tables) -> DataFrame:
    """Per party: its main contact, the resident who is in it now or was last,
    and the names of all who ever were."""
    m = t.party_member.withColumn("full_name", F.trim(F.regexp_replace("full_name", " +", " ")))
    contact = current_record(m.filter(F.col("member_type") == "Resident"), "party_id", "created_at", "end_date", "id",
                             carry=["person_id", "full_name"])
    names = m.groupBy("party_id").agg(F.array_join(F.array_sort(F.collect_set("full_name")), " | ").alias("member_names"))
    return names.join(contact.select("party_id", F.col("person_id").alias("contact_id"),
                                     F.col("full_name").alias("contact_name")), "party_id", "left")


def latest_screening(t: Tables) -> DataFrame:
    """Per party: the latest complete screening response, its decision and
    credit score, and its advice as a JSON object."""
    req = t.screening_request.select(F.col("id").alias("submission_request_id"), "party_id")
    done = (responses(t, F.col("status") == "Complete")
            .join(req, "submission_request_id"))
    return last_per_key(done, "party_id", ["created_at", "id"],
                        carry=["application_decision", "credit_score", "created_at", "recommendations"]).select(
        "party_id", F.col("application_decision").alias("screening_decision"),
        F.col("credit_score"), F.col("created_at").alias("screened_at"),
        F.to_json(F.struct(F.coalesce(base.recommendation_texts(F.col("recommendations")), F.array())
                           .alias("recommendation(s)"))).alias("screening_advice"))


def sales_facts(ctx: RunContext) -> dict[str, Column]:
    """How far along a party is: channel, forecast weight, answers and days between steps.

    A party is fully qualified once it has answered all questions: cash at hand
    or not, a move-in time, who will live there, and the number of bedrooms.
    Days count the calendar days between two steps, where both took place.
    """
    label = F.col("first_contact_channel")
    for raw, name in CHANNEL_LABELS.items():
        label = F.when(F.col("first_contact_channel") == raw, name).otherwise(label)
    known = F.col("first_contact_channel").isin(*CHANNEL_LABELS)
    days = F.date_diff(local_date(ctx.as_of_col(), F.col("zone")), F.to_date("created_local"))
    weight = F.lit(1.0)
    for least, value in reversed(FORECAST_WEIGHTS):
        weight = F.when(days > least, value).otherwise(weight)
    answered = F.size("bedrooms") > 0
    qualified = (F.col("cash_available").isin("YES", "NO") & F.col("move_in_time").isin(*MOVE_IN_TIMES)
                 & (F.coalesce("group_profile", F.lit("")) != "") & (F.col("group_profile") != "NOT_YET_DETERMINED")
                 & answered)
    toured, signed = F.to_date("first_tour_local"), F.to_date("signed_local")
    applied = local_date(F.col("applied_at"), F.col("zone"))
    return {
        "initial_channel": F.when(known, label).otherwise("Digital"),
        "forecast_weight": F.when(days.isNotNull(), weight),
        "fully_qualified": F.coalesce(qualified, F.lit(False)),
        **{f"wants_{b.lower()}": F.array_contains("bedrooms", b) for b in BEDROOMS},
        "wants_unknown": ~answered,
        "first_agent_contact_local": local_time(F.col("first_agent_contact"), F.col("zone")),
        "applied_local": local_time(F.col("applied_at"), F.col("zone")),
        "days_tour_to_application": F.date_diff(applied, toured),
        "days_application_to_signing": F.date_diff(signed, applied),
        "days_tour_to_signing": F.date_diff(signed, toured),
        "held_manually": F.coalesce("held_manual", F.lit(False)),
        "held_automatically": F.coalesce("held_automatic", F.lit(False)),
    }


def party_facts_frame(t: Tables, ctx: RunContext, workflows: tuple[str, ...] | None = None,
                      tour_order: str = "created_at") -> DataFrame:
    m = party_milestones_frame(t, ctx, workflows, tour_order)
    p = base.parties(t).select(
        F.col("id").alias("party_id"), "state", "workflow_state", "party_group_id",
        F.col("user_id").alias("owner"), "owner_team",
        F.trim(F.col("source")).alias("source"), "campaign_id", "first_contact_channel",
        "creation_type", F.col("team_property_program_id").alias("program_id"),
        "group_profile", F.col("num_bedrooms").alias("bedrooms"),
        F.array_join(F.col("num_bedrooms"), ", ").alias("num_bedrooms"))
    mix = channel_mix_frame(t, m.select("party_id"))
    holds = hold_counts(t)
    applied = t.screening_request.groupBy("party_id").agg(F.min("created_at").alias("applied_at"))
    df = (m.join(p, "party_id")
          .join(lead_score_frame(m), "party_id")
          .join(mix, "party_id", "left")
          .join(holds, "party_id", "left")
          .join(latest_screening(t), "party_id", "left")
          .join(applied, "party_id", "left")
          .join(party_people(t), "party_id", "left")
          .join(first_contacts(t).select("party_id", "first_agent_contact"), "party_id", "left"))
    return df.select(
        "party_id", "property_id", "workflow_name", "state", "workflow_state",
        "party_group_id", "owner", "owner_team",
        "created_local", "close_reason", "reportable", "first_tour_local", "signed_local",
        "days_to_close",
        "source", "campaign_id", "first_contact_channel", "creation_type", "program_id",
        "lead_score", "qualified", "move_in_time", "cash_available", "group_profile",
        "num_bedrooms",
        "channel_mix", "n_messages", "n_inbound_calls",
        local_time(F.col("last_inbound"), F.col("zone")).alias("last_inbound_local"),
        F.coalesce(F.col("n_holds"), F.lit(0)).cast("bigint").alias("n_holds"),
        F.coalesce(F.col("open_holds"), F.lit(0)).cast("bigint").alias("open_holds"),
        "last_held_unit",
        "screening_decision", "credit_score", "screening_advice", "contact_id", "contact_name", "member_names",
        local_time(F.col("screened_at"), F.col("zone")).alias("screened_local"),
        *(value.alias(name) for name, value in sales_facts(ctx).items()),
    )


def party_facts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per newLease or renewal party: milestones, attribution, lead score,
    qualification, channel mix, holds and latest screening result, with the
    forecast weight and the days from tour to application to signing."""
    utc_session(spark)
    return party_facts_frame(Tables(spark, root), ctx)


def active_lease_party_facts(spark: SparkSession, root: str,
                             ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """party_facts for activeLease parties (residents in their lease), with
    the first completed tour picked by tour time rather than creation, and
    whether a payment plan was activated."""
    utc_session(spark)
    t = Tables(spark, root)
    plans = t.leasing_party.select(F.col("id").alias("party_id"), has_payment_plan("metadata"))
    return party_facts_frame(t, ctx, ("activeLease",), "tour_start").join(plans, "party_id", "left")


def has_payment_plan(metadata: str) -> Column:
    """Whether a party's metadata holds the date on which its payment plan was activated."""
    date = F.get_json_object(metadata, "$.activatePaymentPlanDate")
    return F.coalesce(F.trim(date) != "", F.lit(False)).alias("has_payment_plan")


def active_lease_by_unit_frame(t: Tables, ctx: RunContext) -> DataFrame:
    active = t.leasing_party.filter(F.col("workflow_name") == "activeLease").select(
        F.col("id").alias("party_id"))
    q = t.lease_quote.select(F.col("id").alias("quote_id"), "inventory_id")
    lc = (base.leases(t).filter(F.col("status") == "executed")
          .join(active, "party_id").join(q, "quote_id"))
    months = term_months(F.col("lease_term_text"))
    lc = lc.select(
        "inventory_id", "party_id", F.col("id").alias("lease_id"), "sign_date",
        "lease_start_at", "lease_end_at", "lease_end_text", months.alias("term_months"))
    latest = last_per_key(lc, "inventory_id", ["lease_start_at", "sign_date", "lease_id"])
    u = t.unit_inventory.select(
        F.col("id").alias("inventory_id"), "property_id", F.col("name").alias("unit_name"),
        "state", "state_start_date", "availability_date")
    df = base.with_zone(latest.join(u, "inventory_id"), t, "property_id", ctx)
    start = local_date(F.col("lease_start_at"), F.col("zone"))
    end = local_date(F.col("lease_end_at"), F.col("zone"))
    by_term = F.when(F.col("term_months") > 0, F.add_months(start, F.col("term_months")))
    on_notice = F.col("state").isin(*NOTICE_STATES)
    return df.select(
        "inventory_id", "property_id", "unit_name", "party_id", "lease_id",
        start.alias("lease_start"),
        F.coalesce(end, by_term).alias("lease_end"),
        end.isNull().alias("end_from_term"),
        "term_months",
        F.when(on_notice, local_date(F.col("state_start_date"), F.col("zone"))).alias("notice_date"),
        F.when(on_notice, local_date(F.col("availability_date"), F.col("zone"))).alias("vacate_date"),
        "state",
    )


def active_lease_by_unit(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per unit, the latest executed lease of an activeLease party: lease start
    and end (an unreadable end is start plus term), and, while the
    unit is on notice, the notice and expected vacate dates."""
    utc_session(spark)
    return active_lease_by_unit_frame(Tables(spark, root), ctx)


def tour_event_export_frame(t: Tables, ctx: RunContext) -> DataFrame:
    tours = base.tours(t).select(
        F.col("id").alias("first_tour_id"), "completion_date", "tour_type", "inventories")
    first = first_completed_tours(t).select("party_id", "first_tour_id").join(tours, "first_tour_id")
    parties = base.parties(t)
    close_reason = F.when(F.col("end_date").isNotNull(),
                          F.coalesce(F.col("archive_reason_id"), F.col("close_reason_id")))
    p = (parties.filter(~F.coalesce(close_reason.isin(*EXPORT_DROPPED_REASONS), F.lit(False)))
         .select(F.col("id").alias("party_id"),
                 F.col("assigned_property_id").alias("property_id"),
                 F.col("user_id").alias("agent_id")))
    members = first_per_key(
        t.party_member.filter(F.col("end_date").isNull())
        .withColumn("member_name", F.regexp_replace(F.trim(F.col("full_name")), r"\s+", " ")),
        "party_id", ["created_at", "id"], carry=["member_name"])
    df = base.with_zone(first.join(p, "party_id").join(members, "party_id", "left"),
                        t, "property_id", ctx)
    run_day = local_date(ctx.as_of_col(), F.col("zone"))
    today = df.filter(local_date(F.col("completion_date"), F.col("zone")) == run_day)
    pairs = F.array(*[
        F.struct(F.lit(i).alias("seq"), F.lit(n).alias("name"), v.cast("string").alias("value"))
        for i, (n, v) in enumerate([
            ("party_id", F.col("party_id")),
            ("member_name", F.col("member_name")),
            ("property_id", F.col("property_id")),
            ("tour_id", F.col("first_tour_id")),
            ("completed_local", F.date_format(local_time(F.col("completion_date"), F.col("zone")),
                                              "yyyy-MM-dd HH:mm:ss")),
            ("tour_type", F.col("tour_type")),
            ("agent_id", F.col("agent_id")),
            ("units", F.array_join(F.col("inventories"), ";")),
        ])
    ])
    body = today.select(F.col("party_id").alias("record"), F.inline(pairs))
    day = ctx.as_of_utc.replace(tzinfo=dt.timezone.utc).astimezone(
        ZoneInfo(ctx.tenant_zone)).date().isoformat()
    header = t.spark.createDataFrame(
        [("#header", 0, "export", "first_completed_tours"), ("#header", 1, "run_date", day)],
        "record string, seq int, name string, value string")
    lines = header.unionByName(body.select("record", F.col("seq").cast("int"), "name", "value"))
    return numbered(lines, [F.desc(F.col("record") == "#header"), F.col("record"), F.col("seq")], "line").orderBy("line")


def tour_event_export(spark: SparkSession, root: str,
                      ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Each party's first completed tour, when it was completed on the run
    day (in the property's zone), as eight name/value pairs per party (with
    the first current member's name and the party's own agent) after two header rows naming the export
    and the run date (in the tenant zone). The rows are in the order of the
    file, which ``line`` counts, so its parts follow each other when written.
    Parties closed as non-reportable or not for leasing are left out."""
    utc_session(spark)
    return tour_event_export_frame(Tables(spark, root), ctx)
