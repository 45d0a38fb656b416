"""Communication reports: message links, call outcomes, response times.

The message log is the largest table and one party can own a large share of
it. Per-party results that are aggregates (channel mix, latest message) are
plain aggregates with map-side combining. The previous message of a party and
the reply to a run of waiting messages are bucketed as-of lookups, so the
busiest party is sorted in many small (party, day) groups, not in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session, written
from leasemart.functions.timecols import (
    dhms_text,
    local_time,
    seconds_between,
    working_minutes as working_minutes_between,
    zone_or,
)
from leasemart.operators.picks import extreme_with_ties
from leasemart.operators.temporal import asof_join, previous_in_key
from leasemart.plans import base
from leasemart.sources.tables import Tables

CALLBACK_ACTIONS = ("call back", "call_back")
CHANNELS = ("Call", "Email", "Sms")


def party_communication_links(spark: SparkSession, root: str,
                              ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per distinct message and element of its parties array, with the
    0-based position; empty arrays give no row."""
    utc_session(spark)
    c = Tables(spark, root).communication_log
    return c.select(
        F.col("id").alias("comm_id"), F.posexplode("parties").alias("position", "party_id"),
        "type", "direction", "created_at",
    ).select("comm_id", F.col("position").cast("int"), "party_id", "type", "direction",
             "created_at")


def outcome(type_, missed, voicemail, secs, action, dial_status, with_voicemail_hangup=True):
    """First-match call outcome label."""
    blank_dial = dial_status.isNull() | (dial_status == "") | (dial_status == "completed")
    o = F.when(type_ != "Call", "Not a call").when(voicemail, "Voicemail")
    if with_voicemail_hangup:
        o = o.when(F.coalesce(action == "voicemail", F.lit(False)) & ~voicemail, "Hang up")
    return (
        o.when(~missed & (secs.isNull() | (secs == 0)) & blank_dial, "Hang up")
        .when(missed & action.isNull(), "Hang up")
        .when(~missed & F.coalesce(secs > 0, F.lit(False)), "Completed")
        .when(F.coalesce(action.isin(*CALLBACK_ACTIONS), F.lit(False)), "Callback")
    )


def call_outcomes(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Outcome label of every message: not a call, voicemail, hang-up,
    completed or callback, first match wins."""
    utc_session(spark)
    m = base.messages(Tables(spark, root))
    o = outcome(F.col("type"), F.col("is_missed"), F.col("is_voicemail"),
                F.col("duration_seconds"), F.col("queue_stats.caller_requested_action"),
                F.col("dial_status"))
    return m.select(F.col("id").alias("comm_id"), "type", "direction",
                    F.col("duration_seconds").cast("int").alias("call_seconds"),
                    o.alias("outcome"))


def call_duration_seconds(spark: SparkSession, root: str,
                          ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per call: 'mm:ss' duration in seconds, and queue wait in seconds and as
    'D days HH:MM:SS'."""
    utc_session(spark)
    m = base.messages(Tables(spark, root), F.col("type") == "Call")
    q = seconds_between(F.col("queue_stats.entry_time"), F.col("queue_stats.exit_time"))
    return m.select(F.col("id").alias("comm_id"),
                    F.col("duration_seconds").cast("int").alias("duration_seconds"),
                    q.alias("queue_seconds")).withColumn("queue_text", dhms_text(F.col("queue_seconds")))


def _first_party_zone(t: Tables, df: DataFrame, ctx: RunContext) -> DataFrame:
    """Add ``zone``: the zone of the property of the party in element 0 of
    ``parties``; the tenant zone when the array is empty or a link is missing."""
    p = t.leasing_party.select(F.col("id").alias("_pid"), F.col("assigned_property_id").alias("_prop"))
    z = base.property_zones(t)
    out = (df.withColumn("_first", F.get(F.col("parties"), 0))
           .join(p, F.col("_first") == F.col("_pid"), "left")
           .join(z, F.col("_prop") == F.col("_prop_id"), "left")
           .withColumn("zone", zone_or(F.col("_prop_zone"), ctx.tenant_zone)))
    return out.drop("_pid", "_prop", "_prop_id", "_prop_zone")


def local_event_times(spark: SparkSession, root: str,
                      ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Each message's time on the wall clock of its first party's property
    zone (tenant zone as fallback), with local hour and weekday."""
    utc_session(spark)
    t = Tables(spark, root)
    m = _first_party_zone(t, t.communication_log.select("id", "parties", "created_at"), ctx)
    lt = local_time(F.col("created_at"), F.col("zone"))
    return m.select(F.col("id").alias("comm_id"), "zone", lt.alias("created_local"),
                    F.hour(lt).alias("local_hour"),
                    F.date_format(lt, "EEEE").alias("local_weekday"))


def party_channel_mix(spark: SparkSession, root: str,
                      ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per party (all parties): sorted set of Call/Email/Sms channels used or
    'Other', distinct message count, inbound calls and latest inbound time."""
    utc_session(spark)
    t = Tables(spark, root)
    return channel_mix_frame(t, t.leasing_party.select(F.col("id").alias("party_id")))


def channel_mix_frame(t: Tables, p: DataFrame) -> DataFrame:
    """Channel mix, message and inbound-call counts and latest inbound time
    for the parties of ``p`` (a frame with ``party_id``)."""
    links = t.communication_log.select(
        "type", "direction", "created_at", F.explode(F.array_distinct("parties")).alias("party_id"))
    inbound = F.col("direction") == "in"
    agg = links.groupBy("party_id").agg(
        *[F.max((F.col("type") == ch).cast("int")).alias(f"has_{ch}") for ch in CHANNELS],
        F.count(F.lit(1)).alias("n_messages"),
        F.sum((inbound & (F.col("type") == "Call")).cast("long")).alias("n_inbound_calls"),
        F.max(F.when(inbound, F.col("created_at"))).alias("last_inbound"),
    )
    out = p.join(agg, "party_id", "left")
    mix = F.concat_ws(", ", *[F.when(F.col(f"has_{ch}") == 1, F.lit(ch)) for ch in CHANNELS])
    return out.select(
        "party_id",
        F.when(mix == "", "Other").otherwise(mix).alias("channel_mix"),
        F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint").alias("n_messages"),
        F.coalesce(F.col("n_inbound_calls"), F.lit(0)).cast("bigint").alias("n_inbound_calls"),
        "last_inbound",
    )


def previous_message_gap(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """For every message of a party, the party's previous message (by time,
    then id) and the whole seconds between them.

    Messages look back within their party and day, so the party that owns a
    large share of the log is sorted in many small groups rather than in one
    task, and the log is read once.
    """
    utc_session(spark)
    c = Tables(spark, root).communication_log
    links = c.select(F.col("id").alias("comm_id"), "direction", "created_at",
                     F.explode("parties").alias("party_id")).dropDuplicates(["party_id", "comm_id"])
    prev = previous_in_key(links, "party_id", "created_at", "comm_id", ["comm_id", "created_at", "direction"])
    return prev.select(
        "party_id", "comm_id", "created_at",
        F.col("prev_comm_id").alias("prev_id"), "prev_direction",
        seconds_between(F.col("prev_created_at"), F.col("created_at")).alias("gap_seconds"),
    )


def latest_comm_by_group(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per party group, the latest message that was not missed (a call must
    last over 15 seconds); ties all kept."""
    utc_session(spark)
    t = Tables(spark, root)
    m = base.messages(t)
    m = m.filter(~F.coalesce(F.col("is_missed_raw"), F.lit(False)))
    m = m.filter((F.col("type") != "Call") | F.coalesce(F.col("duration_seconds") > 15, F.lit(False)))
    links = m.select(F.col("id").alias("comm_id"), "type", "direction", "created_at",
                     F.explode(F.array_distinct("parties")).alias("party_id"))
    g = t.leasing_party.select(F.col("id").alias("party_id"), "party_group_id")
    df = links.join(g, "party_id")
    best = extreme_with_ties(df, "party_group_id", "created_at", use_max=True)
    return best.select("party_group_id", "comm_id", "party_id", "type", "direction", "created_at")


def _message_rows_with_zone(t: Tables, ctx: RunContext) -> DataFrame:
    """Distinct non-contact-event messages, one row per existing party, with
    the party's zone and connected/waiting flags."""
    m = base.messages(t, F.col("type") != "ContactEvent")
    links = m.select("id", "type", "direction", "created_at", "is_missed", "is_voicemail",
                     "duration_seconds", F.explode("parties").alias("party_id"))
    p = t.leasing_party.select(F.col("id").alias("party_id"), "assigned_property_id")
    df = base.with_zone(links.join(p, "party_id"), t, "assigned_property_id", ctx)
    connected = (~F.col("is_missed") & ~F.col("is_voicemail")
                 & F.coalesce(F.col("duration_seconds") > 0, F.lit(False)))
    return df.withColumn("waiting", (F.col("direction") == "in") & ~connected)


def response_times_frame(t: Tables, ctx: RunContext) -> DataFrame:
    df = _message_rows_with_zone(t, ctx)
    rows = written(df.select("party_id", "assigned_property_id", "id", "created_at", "waiting",
                             "is_missed", local_time(F.col("created_at"), F.col("zone")).alias("t_local")),
                   "messages-by-party")
    # every waiting row of a run has the same next non-waiting row of its
    # party, and that row answers the run; so a forward as-of lookup from the
    # waiting rows to the others, grouped by the answer, gives each answered
    # run with its first row. Both steps spread the busiest party over many
    # tasks: the lookup by (party, day), the aggregate by answer.
    waiting = rows.filter(F.col("waiting"))
    answers = rows.filter(~F.col("waiting")).select("party_id", "id", "created_at", "t_local")
    paired = asof_join(waiting, answers, key="party_id", left_ts="created_at",
                       right_ts="created_at", left_id="id", right_id="id",
                       right_cols=["t_local"], prefix="ans_", strict=True, forward=True)
    first = F.min_by(F.struct("id", "t_local", "is_missed", "assigned_property_id"),
                     F.struct("created_at", "id"))
    starts = (paired.filter(F.col("ans_id").isNotNull())
              .groupBy("party_id", "ans_id")
              .agg(first.alias("f"), F.first("ans_t_local").alias("ans_t_local"))
              .select("party_id", "ans_id", "ans_t_local", "f.*"))
    return starts.select(
        "party_id", "assigned_property_id", F.col("id").alias("in_id"),
        F.col("ans_id").alias("out_id"),
        F.col("t_local").alias("in_time"), F.col("ans_t_local").alias("out_time"),
        F.col("is_missed"),
    ).select(
        "party_id", "assigned_property_id", "in_id", "out_id", "in_time", "out_time",
        seconds_between(F.col("in_time"), F.col("out_time")).alias("seconds"),
        F.ceil(seconds_between(F.col("in_time"), F.col("out_time")) / 60)
        .cast("bigint").alias("minutes"),
        working_minutes_between(F.col("in_time"), F.col("out_time")).alias("working_minutes"),
        "is_missed",
    )


def response_times(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per answered run of waiting inbound messages of a party: the
    run's first message, the reply, and seconds, minutes (rounded up) and
    working minutes (Mon-Sat 08:00-17:00) between them, on the wall clock."""
    utc_session(spark)
    return response_times_frame(Tables(spark, root), ctx).drop("assigned_property_id")


def working_minutes(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Working minutes from each queued call's entry to its call-back, on the
    wall clock of the first party's property."""
    utc_session(spark)
    t = Tables(spark, root)
    c = t.where("communication_log", F.col("queue_stats.entry_time").isNotNull()
                & F.col("queue_stats.call_back_time").isNotNull())
    c = _first_party_zone(t, c.select("id", "parties", "queue_stats"), ctx)
    s = local_time(F.col("queue_stats.entry_time"), F.col("zone"))
    e = local_time(F.col("queue_stats.call_back_time"), F.col("zone"))
    return c.select(F.col("id").alias("comm_id"), s.alias("start_local"), e.alias("end_local")
                    ).withColumn("working_minutes",
                                 working_minutes_between(F.col("start_local"), F.col("end_local")))


def response_time_percentiles(spark: SparkSession, root: str,
                              ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Approximate median and 90th percentile of response seconds per property
    and month of the waiting message (rank error at most 1/10000 of the group)."""
    utc_session(spark)
    r = response_times_frame(Tables(spark, root), ctx)
    pct = F.percentile_approx("seconds", [0.5, 0.9], 10000)
    out = r.groupBy(F.col("assigned_property_id").alias("property_id"),
                    F.trunc(F.to_date("in_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_pairs"), pct.alias("_p"))
    return out.select("property_id", "month", "n_pairs",
                      F.col("_p")[0].cast("bigint").alias("p50"),
                      F.col("_p")[1].cast("bigint").alias("p90"))


def distinct_contacts_approx(spark: SparkSession, root: str,
                             ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Approximate distinct persons sending inbound messages per property and
    UTC month (HyperLogLog++, relative error about 1%)."""
    utc_session(spark)
    t = Tables(spark, root)
    c = t.where("communication_log", F.col("direction") == "in")
    rows = c.select(F.get(F.col("parties"), 0).alias("party_id"), "created_at",
                    F.explode("persons").alias("person_id"))
    p = t.leasing_party.select(F.col("id").alias("party_id"), F.col("assigned_property_id").alias("property_id"))
    rows = rows.join(p, "party_id").filter(F.col("person_id").isNotNull())
    return rows.groupBy("property_id", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.approx_count_distinct("person_id", 0.01).cast("bigint").alias("persons"))
