"""Dimensions and lookups: the property dimension and mapping-table enrichment.

The property dimension is small (one row per property) but is joined by
every local-time report, so it keeps only properties whose zone is a real
IANA name. The set of zone names is the IANA database shipped with Python
(a few hundred names, a bounded broadcast). Mapping tables (regions,
marketing-source categories) are supplied by the caller and broadcast after
a size check. The calendar spans the tables' days plus five years; it is
extended by inserting only the days it lacks.
"""

from __future__ import annotations

import os
import uuid
import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, shared_folder, utc_session
from leasemart.functions import payloads as P
from leasemart.functions.timecols import local_date, local_time
from leasemart.operators.lookups import lookup_join, mapping_frame
from leasemart.sources.sinks import insert_missing
from leasemart.sources.tables import Tables


def zone_names(spark: SparkSession) -> DataFrame:
    """The IANA zone names known to this runtime, one per row (column ``zone_name``)."""
    return mapping_frame(spark, [(z,) for z in sorted(zoneinfo.available_timezones())],
                         ["zone_name"])


def property_dim(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per property with a valid zone: address with 'N/A' defaults,
    UTC offset at the run instant, local lifecycle times and an active label."""
    utc_session(spark)
    p = Tables(spark, root).property_site
    zones = zone_names(spark)
    p = p.join(zones, p["timezone"] == zones["zone_name"], "left_semi")
    now = ctx.as_of_col()
    offset = F.timestamp_diff("SECOND", now, F.from_utc_timestamp(now, F.col("timezone")))
    na = F.lit("N/A")
    return p.select(
        F.col("id").alias("property_id"), "name", "display_name", "legal_name", "timezone",
        (offset / F.lit(3600.0)).alias("utc_offset_hours"),
        F.coalesce("city", na).alias("city"),
        F.coalesce("state", na).alias("state"),
        F.coalesce("postal_code", na).alias("postal_code"),
        local_time(F.col("created_at"), F.col("timezone")).alias("created_local"),
        local_time(F.col("start_date"), F.col("timezone")).alias("acquired_local"),
        local_time(F.col("end_date"), F.col("timezone")).alias("disposed_local"),
        F.when(F.col("inactive"), "Inactive").otherwise("Active").alias("status"),
    )


def property_regions_frame(properties: DataFrame, mapping: DataFrame) -> DataFrame:
    """Properties enriched from mapping rows (name, legal_name, region) by exact name."""
    m = mapping.select(F.col("name").alias("_map_name"),
                       F.col("legal_name").alias("mapped_legal_name"), "region")
    out = lookup_join(properties, m, "name", "_map_name")
    return out.select(F.col("id").alias("property_id"), "name", "mapped_legal_name", "region")


def property_regions(spark: SparkSession, root: str, mapping: DataFrame,
                     ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Every property with the legal name and region of its mapping row, NULL when unmapped."""
    utc_session(spark)
    return property_regions_frame(Tables(spark, root).property_site, mapping)


def source_translation_frame(parties: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parties with the category of their raw source spelling (case and spaces matter)."""
    m = P.parse("metadata", P.PARTY_METADATA)
    p = parties.select(F.col("id").alias("party_id"), m["source"].alias("raw_source"))
    cat = mapping.select(F.col("source").alias("_map_source"), "category")
    out = lookup_join(p, cat, "raw_source", "_map_source")
    return out.select(
        "party_id", "raw_source", "category",
        (F.col("raw_source").isNotNull() & F.col("category").isNull()).alias("is_unmapped"),
    )


def source_translation(spark: SparkSession, root: str, mapping: DataFrame,
                       ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per party, the category of its raw marketing source through ``mapping``
    (columns source, category), with a flag for sources the mapping lacks."""
    utc_session(spark)
    return source_translation_frame(Tables(spark, root).leasing_party, mapping)


# Days the calendar runs past the run day (five years).
CALENDAR_DAYS_AHEAD = 1826


def calendar_frame(t: Tables, ctx: RunContext) -> DataFrame:
    """One row per day from the first party's creation day (tenant zone) to
    five years after the run day, with keys, names, week and month bounds."""
    zone = F.lit(ctx.tenant_zone)
    first = t.leasing_party.agg(F.min("created_at").alias("first"))
    run_day = local_date(ctx.as_of_col(), zone)
    days = first.select(F.explode(F.sequence(
        local_date(F.col("first"), zone), F.date_add(run_day, CALENDAR_DAYS_AHEAD))).alias("day"))
    d = F.col("day")
    iso_dow = F.weekday(d) + 1
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        (F.dayofweek(d) - 1).alias("day_of_week"), iso_dow.alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("iso_week"),
        F.trunc(d, "month").alias("month_start"), F.last_day(d).alias("month_end"),
        F.date_sub(d, iso_dow - 1).alias("week_start"),
        F.date_add(d, 7 - iso_dow).alias("week_end"),
        (iso_dow >= 6).alias("is_weekend"),
        F.lit(None).cast("string").alias("holiday_name"),
        F.lit(False).alias("is_holiday"),
    )


def extend_calendar(spark: SparkSession, root: str, path: str,
                    ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Add to the calendar table at ``path`` the days it lacks; days already
    there (with any holiday names set on them) are left as they are."""
    utc_session(spark)
    insert_missing(spark, calendar_frame(Tables(spark, root), ctx), path, ["date_key"])
    return spark.read.parquet(path)


def date_dimension(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The calendar for the tables' span, built into a new table under the
    cluster's checkpoint folder and extended a second time, which adds nothing."""
    path = os.path.join(shared_folder(spark), f"calendar-{uuid.uuid4().hex[:12]}")
    extend_calendar(spark, root, path, ctx)
    return extend_calendar(spark, root, path, ctx)
