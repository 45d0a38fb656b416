"""Call and message fact tables, and the party owner at the time of each call.

The owner log has one row per assignment of a party to an owner; an assignment
lasts until the party's next one. The owner at an instant is therefore the
latest assignment at or before it, which one bucketed as-of join finds: the
busiest party holds about a tenth of the message log and is spread over many
tasks. Per-call counters (transfers) are aggregates joined back on the call id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions.timecols import local_time, seconds_between
from leasemart.operators.picks import first_per_key
from leasemart.operators.temporal import asof_join
from leasemart.plans import base
from leasemart.plans.comms import outcome
from leasemart.sources.tables import Tables

# An inbound call meets the service level when it completes after waiting in
# the queue less than this many seconds (or without queueing).
SLA_QUEUE_SECONDS = 90


def party_owners(t: Tables) -> DataFrame:
    """Per party: creation, current owner and team, and the first assignment, if any."""
    first = first_per_key(t.party_owner_log, "party_id", ["started_at", "id"],
                          carry=["id", "user_id", "team_id"])
    return t.leasing_party.select(
        F.col("id").alias("party_id"), F.col("created_at").alias("party_created_at"),
        F.col("user_id").alias("current_owner"), F.col("owner_team").alias("current_team"),
    ).join(first.select("party_id", F.col("id").alias("first_assignment"),
                        F.col("user_id").alias("first_owner"), F.col("team_id").alias("first_team")),
           "party_id", "left")


def with_owner(t: Tables, facts: DataFrame, ts: str) -> DataFrame:
    """Add who owned the row's ``party_id`` at ``ts``: owner_id, owner_team_id, owner_since.

    The latest assignment at or before ``ts`` decides (the greatest id among
    those of one instant). The first owner counts from the party's creation
    on. Before that, and for a party that was never assigned, it is the
    party's current owner, with owner_since NULL.
    """
    at = asof_join(facts, t.party_owner_log, key="party_id", left_ts=ts, right_ts="started_at",
                   left_id=None, right_id="id", right_cols=["user_id", "team_id", "started_at"],
                   prefix="_log_")
    df = at.join(party_owners(t), "party_id", "left")
    assigned = F.col("_log_id").isNotNull()
    waiting = F.col("first_assignment").isNotNull() & (F.col(ts) >= F.col("party_created_at"))

    def pick(log, first, current):
        return F.when(assigned, F.col(log)).when(waiting, F.col(first)).otherwise(current)

    return df.select(
        *facts.columns,
        pick("_log_user_id", "first_owner", F.col("current_owner")).alias("owner_id"),
        pick("_log_team_id", "first_team", F.col("current_team")).alias("owner_team_id"),
        F.when(assigned & (F.col("_log_id") != F.col("first_assignment")), F.col("_log_started_at"))
        .when(assigned | waiting, F.least("_log_started_at", "party_created_at"))
        .alias("owner_since"),
    )


def owner_history(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Ownership spans per party from the owner log: one row per assignment,
    which ends when the party's next one starts. The first span starts at the
    party's creation if that comes earlier."""
    utc_session(spark)
    t = Tables(spark, root)
    # a party changes owners a few times in its life, however many messages it has
    w = Window.partitionBy("party_id").orderBy("started_at", "id")
    created = t.leasing_party.select(F.col("id").alias("party_id"),
                                     F.col("created_at").alias("party_created_at"))
    spans = (t.party_owner_log.withColumn("valid_to", F.lead("started_at").over(w))
             .withColumn("place", F.row_number().over(w)).join(created, "party_id", "left"))
    start = F.when(F.col("place") == 1, F.least("started_at", "party_created_at"))
    return spans.select(
        F.col("id").alias("assignment_id"), "party_id", F.col("user_id").alias("owner_id"),
        F.col("team_id").alias("owner_team_id"),
        F.coalesce(start, "started_at").alias("valid_from"), "valid_to")


def _call_links(t: Tables) -> DataFrame:
    """Distinct calls, one row per linked party, with the parsed payload."""
    m = base.messages(t, F.col("type") == "Call")
    return m.select("*", F.posexplode("parties").alias("position", "party_id"))


def owner_at_call_time(spark: SparkSession, root: str,
                       ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per call and linked party: the owner who held the party when the call
    happened, from the owner log, next to the owner stamped on the call."""
    utc_session(spark)
    t = Tables(spark, root)
    calls = _call_links(t).select(
        F.col("id").alias("comm_id"), "party_id", F.col("position").cast("int").alias("position"),
        "created_at", "direction", F.col("party_owner").alias("stamped_owner"))
    return with_owner(t, calls, "created_at")


def _transfers(t: Tables) -> DataFrame:
    """Number of messages transferred from each message."""
    return (t.where("communication_log", F.col("transferred_from_comm_id").isNotNull())
            .groupBy(F.col("transferred_from_comm_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("transfers")))


def _outcome_col() -> F.Column:
    return outcome(F.col("type"), F.col("is_missed"), F.col("is_voicemail"),
                   F.col("duration_seconds"), F.col("queue_stats.caller_requested_action"),
                   F.col("dial_status"))


def call_facts_frame(t: Tables, ctx: RunContext) -> DataFrame:
    parties = base.lease_parties(t, ctx).select(
        F.col("id").alias("party_id"), F.col("assigned_property_id").alias("property_id"),
        "workflow_name", "zone")
    # only the columns the facts need go through the owner lookup, which
    # shuffles its input; the message text stays behind
    calls = _call_links(t).select(
        "id", "party_id", "type", "direction", "created_at", "duration_seconds", "is_missed",
        "is_voicemail", "dial_status", "queue_stats", "transferred_from_comm_id", "user_id",
        "teams").join(parties, "party_id")
    calls = with_owner(t, calls, "created_at")
    calls = calls.join(_transfers(t), "id", "left")
    secs = F.coalesce(F.col("duration_seconds"), F.lit(0))
    queue = seconds_between(F.col("queue_stats.entry_time"), F.col("queue_stats.exit_time"))
    connected = ~F.col("is_missed") & ~F.col("is_voicemail") & (secs > 0)
    sla = ((F.col("direction") == "in") & (_outcome_col() == "Completed")
           & F.coalesce(queue < SLA_QUEUE_SECONDS, F.lit(True)))
    lt = local_time(F.col("created_at"), F.col("zone"))
    return calls.select(
        F.col("id").alias("comm_id"), "party_id", "property_id", "workflow_name",
        "direction", "created_at", lt.alias("created_local"),
        F.hour(lt).alias("local_hour"), F.date_format(lt, "EEEE").alias("local_weekday"),
        F.when(connected, secs).otherwise(0).cast("bigint").alias("talk_seconds"),
        F.when(F.col("is_voicemail"), secs).otherwise(0).cast("bigint").alias("voicemail_seconds"),
        queue.alias("queue_seconds"),
        F.coalesce(F.col("transfers"), F.lit(0)).cast("bigint").alias("transfers"),
        F.col("transferred_from_comm_id").isNotNull().alias("is_transfer"),
        F.col("user_id").alias("handled_by"),
        "owner_id",
        # an inbound call lists the team it was made to first; nobody answers an outbound one here
        F.when(F.col("direction") == "in", F.get(F.col("teams"), 0)).alias("answering_team"),
        _outcome_col().alias("outcome"),
        sla.alias("in_sla"),
    )


def call_facts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per call of a newLease or renewal party: talk, voicemail and queue
    seconds, transfers, owner at call time, answering team, outcome, whether
    it met the service level, and its local hour and weekday."""
    utc_session(spark)
    return call_facts_frame(Tables(spark, root), ctx)


def communication_facts_frame(t: Tables, ctx: RunContext) -> DataFrame:
    p = base.parties(t).select(
        F.col("id").alias("party_id"), F.col("assigned_property_id").alias("property_id"),
        "workflow_name", F.col("source").alias("party_source"),
        F.col("campaign_id").alias("party_campaign_id"))
    links = base.messages(t).select("*", F.posexplode("parties").alias("position", "party_id"))
    df = base.with_zone(links.join(p, "party_id"), t, "property_id", ctx)
    o = _outcome_col()
    lt = local_time(F.col("created_at"), F.col("zone"))
    qs = F.col("queue_stats")

    def flag(label):
        return (o == label).cast("int")

    return df.select(
        F.col("id").alias("comm_id"), "party_id", F.col("position").cast("int"),
        "property_id", "workflow_name", "type", "direction", "category", "created_at",
        lt.alias("created_local"), F.hour(lt).alias("local_hour"),
        F.date_format(lt, "EEEE").alias("local_weekday"),
        F.coalesce(F.trim(F.col("campaign_source")), F.trim(F.col("party_source"))).alias("source"),
        F.coalesce(F.col("campaign_id"), F.col("party_campaign_id")).alias("campaign_id"),
        F.col("team_property_program_id").alias("program_id"),
        qs["entry_time"].alias("queue_entry"), qs["exit_time"].alias("queue_exit"),
        qs["call_back_time"].alias("call_back_time"),
        F.col("duration_seconds").cast("bigint").alias("call_seconds"),
        o.alias("outcome"),
        flag("Completed").alias("completed_calls"), flag("Hang up").alias("hang_ups"),
        flag("Voicemail").alias("voicemails"), flag("Callback").alias("callbacks"),
        F.col("is_missed").cast("int").alias("missed"),
        F.col("user_id"), "party_owner", "teams", "persons",
        F.size("persons").alias("n_persons"),
    )


def communication_facts(spark: SparkSession, root: str,
                        ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Message-by-party fact table: attribution (message campaign, else the
    party's), queue and call-back times, call seconds, outcome counters, team
    and people lists, and local time, hour and weekday in the property zone."""
    utc_session(spark)
    return communication_facts_frame(Tables(spark, root), ctx)
