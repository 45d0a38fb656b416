"""Typed ingestion of the two JSON-heavy raw tables.

Each job reads its table with the declared schema, parses the JSON payload
once into typed columns and splits the rows in two: the typed table and a
quarantine of rows whose payload is not a JSON object (kept whole, with the
reason, so nothing is silently lost). Repeated message rows are exact copies
and are dropped with one hash shuffle on id.

Called with ``target``, a job writes ``target/<name>`` and
``target/<name>_quarantine`` as Parquet and returns the written typed table;
the write is a full refresh of those two folders only. Called without, it
writes under a fresh folder in the cluster's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, shared_folder, utc_session
from leasemart.functions import payloads as P
from leasemart.sources.tables import read_table

MESSAGE_COLUMNS = (
    "id", "first_party", "n_parties", "type", "direction", "is_missed", "is_voicemail",
    "duration_seconds", "dial_status", "source", "campaign_id", "text_chars", "created_at",
    "updated_at",
)
PARTY_COLUMNS = (
    "id", "assigned_property_id", "workflow_name", "state", "first_contacted_at",
    "first_contact_channel", "source", "campaign_id", "close_reason_id", "archive_reason_id",
    "creation_type", "move_in_time", "cash_available", "group_profile", "num_bedrooms",
    "created_at",
)


def typed_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine) from raw communication_log rows."""
    rows = raw.dropDuplicates(["id"]).withColumn("_ok", P.is_json_object(F.col("message")))
    m = P.parse("message", P.MESSAGE)
    typed = rows.filter("_ok").select(
        "id",
        F.get(F.col("parties"), 0).alias("first_party"),
        F.size("parties").cast("int").alias("n_parties"),
        "type", "direction",
        F.coalesce(m["isMissed"], F.lit(False)).alias("is_missed"),
        F.coalesce(m["isVoiceMail"], F.lit(False)).alias("is_voicemail"),
        P.mmss_seconds(m["duration"]).cast("int").alias("duration_seconds"),
        m["dialStatus"].alias("dial_status"),
        m["campaignData"]["source"].alias("source"),
        m["campaignData"]["campaignId"].alias("campaign_id"),
        F.char_length(m["text"]).cast("int").alias("text_chars"),
        "created_at", "updated_at",
    )
    bad = rows.filter(~F.col("_ok")).drop("_ok").withColumn(
        "quarantine_reason",
        F.when(F.col("message").isNull(), "message is NULL")
        .otherwise("message is not a JSON object"))
    return typed, bad


def typed_parties(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine) from raw leasing_party rows."""
    rows = raw.withColumn("_ok", P.is_json_object(F.col("metadata")))
    m = P.parse("metadata", P.PARTY_METADATA)
    q = P.parse("qualification_questions", P.QUALIFICATION)
    typed = rows.filter("_ok").select(
        "id", "assigned_property_id", "workflow_name", "state",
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
        "created_at",
    )
    bad = rows.filter(~F.col("_ok")).drop("_ok").withColumn(
        "quarantine_reason",
        F.when(F.col("metadata").isNull(), "metadata is NULL")
        .otherwise("metadata is not a JSON object"))
    return typed, bad


def write_typed(spark: SparkSession, typed: DataFrame, bad: DataFrame, name: str,
                target: str | None) -> DataFrame:
    """Write the typed table and its quarantine under ``target`` (or a fresh
    folder in the checkpoint folder) and return the written typed table."""
    if target is None:
        target = f"{shared_folder(spark)}/ingest-{uuid.uuid4().hex[:12]}"
    out = f"{target.rstrip('/')}/{name}"
    typed.write.mode("overwrite").parquet(out)
    bad.write.mode("overwrite").parquet(f"{out}_quarantine")
    return spark.read.parquet(out)


def ingest_communications(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT,
                          target: str | None = None) -> DataFrame:
    """Typed message table: one row per distinct message id whose payload is a
    JSON object; the others go to the quarantine table."""
    utc_session(spark)
    typed, bad = typed_messages(read_table(spark, root, "communication_log"))
    return write_typed(spark, typed, bad, "communications", target)


def ingest_parties(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT,
                   target: str | None = None) -> DataFrame:
    """Typed party table: metadata and qualification answers as columns; rows
    whose metadata is not a JSON object go to the quarantine table."""
    utc_session(spark)
    typed, bad = typed_parties(read_table(spark, root, "leasing_party"))
    return write_typed(spark, typed, bad, "parties", target)
