"""Marketing spend and what it brought in.

Spend comes from an upload whose columns are all text. Results are those of a
cohort: the parties created in a month, with every later tour and signing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions.timecols import month_start
from leasemart.plans.funnel import party_milestones_frame
from leasemart.plans import base
from leasemart.sources.tables import Tables

MONEY = "decimal(14,2)"


def _money(c: str) -> Column:
    """Text with thousands separators as an amount; NULL when it is no number."""
    return F.regexp_replace(F.trim(c), ",", "").try_cast(MONEY)


def spend_frame(t: Tables) -> DataFrame:
    return t.marketing_spend_upload.filter(F.trim("property") != "").select(
        "line_id", "property", "source", "valid_source",
        F.to_date(F.try_to_timestamp(F.trim("reporting_month"), F.lit("M/d/yy"))).alias("reporting_month"),
        _money("budget").alias("budget"), _money("actual").alias("actual"), "budget_event", "notes")


def import_marketing_spend(spark: SparkSession, root: str,
                           ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The marketing spend upload with its types: month as a date, budget and
    actual as amounts, each NULL when unreadable. Lines without a property are
    left out."""
    utc_session(spark)
    return spend_frame(Tables(spark, root))


def property_spend(t: Tables) -> DataFrame:
    """Spend lines of known properties and months: property_id, month and the amounts."""
    sites = t.property_site.select(F.col("id").alias("property_id"), F.col("name").alias("property"))
    return (spend_frame(t).filter(F.col("reporting_month").isNotNull()).join(sites, "property")
            .withColumn("month", month_start(F.col("reporting_month"))))


def marketing_spend_monthly(spark: SparkSession, root: str,
                            ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Budget and actual marketing spend per property and month, 0 where no
    line has an amount."""
    utc_session(spark)
    return property_spend(Tables(spark, root)).groupBy("property_id", "month").agg(
        F.coalesce(F.sum("budget"), F.lit(0)).cast(MONEY).alias("budget"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast(MONEY).alias("actual"))


def marketing_roi(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per property, month and source: money spent, and the contacts, tours and
    signings of the reportable parties created in that month, with the cost of
    a signing. Sources are compared without case and outer spaces; parties and
    lines without one count as 'unknown'."""
    utc_session(spark)
    t = Tables(spark, root)
    name = F.lower(F.trim("source"))
    source = F.when(name != "", name).otherwise("unknown").alias("source")
    no, one = F.lit(0), F.lit(1)
    spent = property_spend(t).select("property_id", "month", source, "actual", no.alias("contact"),
                                     no.alias("tour"), no.alias("signing"))
    won = party_milestones_frame(t, ctx, carry=("source",)).filter("reportable").select(
        "property_id", month_start(F.to_date("created_local")).alias("month"), source,
        F.lit(None).cast(MONEY).alias("actual"), one.alias("contact"),
        F.col("first_tour_local").isNotNull().cast("int").alias("tour"),
        F.col("signed_local").isNotNull().cast("int").alias("signing"))
    df = spent.unionByName(won).groupBy("property_id", "month", "source").agg(
        F.coalesce(F.sum("actual"), F.lit(0)).cast(MONEY).alias("spend"),
        F.sum("contact").alias("contacts"), F.sum("tour").alias("tours"),
        F.sum("signing").alias("signings"))
    cost = F.round(F.col("spend") / F.when(F.col("signings") > 0, F.col("signings")), 2)
    return df.withColumn("cost_per_signing", cost.cast(MONEY))


def source_list(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The marketing sources that parties or messages name, with how many of each do.

    Spellings that differ in case or outer spaces are one source; the most
    frequent one is shown. The raw tables have no list of sources, so their
    types are left out.
    """
    utc_session(spark)
    t = Tables(spark, root)
    named = base.parties(t).select("source", F.lit(1).alias("party"), F.lit(0).alias("message")).union(
        base.messages(t).select("campaign_source", F.lit(0), F.lit(1)))
    spelled = (named.select(F.trim("source").alias("spelling"), "party", "message").filter("spelling != ''")
               .groupBy("spelling").agg(F.sum("party").alias("p"), F.sum("message").alias("m")))
    return spelled.groupBy(F.lower("spelling").alias("source_name")).agg(
        F.max_by("spelling", F.struct(F.col("p") + F.col("m"), "spelling")).alias("display_name"),
        F.sum("p").alias("n_parties"), F.sum("m").alias("n_messages"))
