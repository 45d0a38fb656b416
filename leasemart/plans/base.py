"""Parsed, deduplicated inputs shared by the reporting tables.

Every JSON payload is parsed once here, into typed columns, and repeated rows
of the append-only logs are dropped once, so the reporting modules work on
clean DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasemart.context import RunContext
from leasemart.functions import payloads as P
from leasemart.functions.timecols import local_time, zone_or
from leasemart.sources.tables import Tables

NEW_LEASE_WORKFLOWS = ("newLease", "renewal")


def parties(t: Tables) -> DataFrame:
    """leasing_party with metadata and qualification parsed into columns."""
    if "parties" in t.shared:
        return t.shared["parties"]
    p = t.leasing_party
    m = P.parse("metadata", P.PARTY_METADATA)
    q = P.parse("qualification_questions", P.QUALIFICATION)
    return p.select(
        "*",
        m["firstContactedDate"].alias("first_contacted_text"),
        P.iso_instant(m["firstContactedDate"]).alias("first_contacted_at"),
        m["firstContactChannel"].alias("first_contact_channel"),
        m["source"].alias("source"),
        m["campaignId"].alias("campaign_id"),
        m["closeReasonId"].alias("close_reason_id"),
        m["archiveReasonId"].alias("archive_reason_id"),
        m["creationType"].alias("creation_type"),
        q["moveInTime"].alias("move_in_time"),
        q["cashAvailable"].alias("cash_available"),
        q["groupProfile"].alias("group_profile"),
        F.coalesce(q["numBedrooms"], F.array().cast("array<string>")).alias("num_bedrooms"),
    )


def property_zones(t: Tables) -> DataFrame:
    """Property id and zone: the dimension every local-time conversion joins."""
    return t.property_site.select(F.col("id").alias("_prop_id"), F.col("timezone").alias("_prop_zone"))


def with_zone(df: DataFrame, t: Tables, prop_col: str, ctx: RunContext,
              out: str = "zone") -> DataFrame:
    """Add the zone of the row's property, or the tenant zone when unknown."""
    z = property_zones(t)
    return (df.join(z, df[prop_col] == z["_prop_id"], "left")
            .withColumn(out, zone_or(F.col("_prop_zone"), ctx.tenant_zone))
            .drop("_prop_id", "_prop_zone"))


def lease_parties(t: Tables, ctx: RunContext) -> DataFrame:
    """newLease and renewal parties with their property's zone."""
    p = parties(t).filter(F.col("workflow_name").isin(*NEW_LEASE_WORKFLOWS))
    return with_zone(p, t, "assigned_property_id", ctx)


def tasks(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct tasks (those satisfying ``where``, if given) with appointment
    metadata parsed."""
    if "tasks" in t.shared:
        return t.shared["tasks"] if where is None else t.shared["tasks"].filter(where)
    k = t.party_task if where is None else t.where("party_task", where)
    m = P.parse("metadata", P.TASK_METADATA)
    return k.select(
        "*",
        P.iso_instant(m["startDate"]).alias("tour_start"),
        P.iso_instant(m["endDate"]).alias("tour_end"),
        m["appointmentResult"].alias("appointment_result"),
        m["inventories"].alias("inventories"),
        m["tourType"].alias("tour_type"),
        m["rescheduled"].alias("rescheduled"),
        m["note"].alias("note"),
        m["closingNote"].alias("closing_note"),
        m["createdBy"].alias("created_by"),
        m["appointmentCreatedFrom"].alias("created_from"),
    )


def tours(t: Tables) -> DataFrame:
    return tasks(t, F.col("name") == "APPOINTMENT")


def parsed_messages(log: DataFrame) -> DataFrame:
    """Rows of the message log with the values of the message payload as columns."""
    m = P.parse("message", P.MESSAGE)
    return log.select(
        "*",
        F.coalesce(m["isMissed"], F.lit(False)).alias("is_missed"),
        F.coalesce(m["isVoiceMail"], F.lit(False)).alias("is_voicemail"),
        m["isMissed"].alias("is_missed_raw"),
        m["isVoiceMail"].alias("is_voicemail_raw"),
        m["duration"].alias("duration_text"),
        P.mmss_seconds(m["duration"]).alias("duration_seconds"),
        m["dialStatus"].alias("dial_status"),
        m["text"].alias("text"),
        m["campaignData"]["source"].alias("campaign_source"),
        m["campaignData"]["campaignId"].alias("campaign_id"),
    )


def logged_messages(t: Tables, where: Column | None = None) -> DataFrame:
    """``messages`` for results that repeated rows do not change: some may repeat."""
    c = t.shared["messages"] if "messages" in t.shared else t.raw("communication_log")
    c = c if where is None else c.filter(where)
    return (c if "messages" in t.shared else parsed_messages(c)).drop("message")


def messages(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct messages (those satisfying ``where``, if given) with the
    message payload parsed.

    Payloads are parsed before repeated rows are dropped, so the shuffle moves
    the few values that a job uses and not the raw text.
    """
    m = logged_messages(t, where)
    return m if "messages" in t.shared else m.dropDuplicates(["id"])


def message_links(t: Tables, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct message and element of its parties array."""
    m = messages(t)
    keep = cols or [c for c in m.columns if c != "parties"]
    return m.select(*[F.col(c) for c in keep],
                    F.posexplode("parties").alias("position", "party_id"))


def local(ts: str, zone: str = "zone"):
    return local_time(F.col(ts), F.col(zone))


def quotes(t: Tables) -> DataFrame:
    """lease_quote with offered terms and quoted one-time charges parsed."""
    q = t.lease_quote
    d = P.parse("published_quote_data", P.QUOTE_DATA)
    return q.select(
        "*",
        d["leaseTerms"].alias("lease_terms"),
        d["additionalAndOneTimeCharges"]["oneTimeCharges"].alias("quote_one_time_charges"),
    )


def leases(t: Tables) -> DataFrame:
    """lease_contract with the published lease parsed into typed columns.

    Additional charges come as an array or as an object keyed by fee id; the
    text is parsed under the schema its first character announces, so an
    object is never read as a one-element array.
    """
    lc = t.lease_contract
    b = P.parse("baseline_data", P.BASELINE)
    pub = b["publishedLease"]
    extra = F.ltrim(pub["additionalCharges"])
    return lc.select(
        "*",
        b["quote"]["leaseTerm"].alias("lease_term_text"),
        b["quote"]["recurrenceCount"].alias("recurrence_count"),
        b["quote"]["moveInDate"].alias("move_in_text"),
        pub["unitRent"].alias("unit_rent"),
        pub["leaseStartDate"].alias("lease_start_text"),
        P.iso_instant(pub["leaseStartDate"]).alias("lease_start_at"),
        pub["leaseEndDate"].alias("lease_end_text"),
        P.iso_instant(pub["leaseEndDate"]).alias("lease_end_at"),
        pub["oneTimeCharges"].alias("one_time_charges"),
        pub["concessions"].alias("concessions"),
        F.when(extra.startswith("["), P.parse(extra, T.ArrayType(P.CHARGE)))
        .alias("additional_charge_list"),
        F.when(extra.startswith("{"), P.parse(extra, T.MapType(T.StringType(), P.CHARGE)))
        .alias("additional_charge_map"),
    )


def recommendation_texts(recommendations: Column) -> Column:
    """The text of every element of a screening response's recommendations."""
    return F.transform(P.parse(recommendations, P.RECOMMENDATIONS), lambda x: x["text"])
