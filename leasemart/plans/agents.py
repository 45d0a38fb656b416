"""What each leasing agent did in a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions.timecols import month_start
from leasemart.plans import base
from leasemart.plans.calls import call_facts_frame, with_owner
from leasemart.sources.tables import Tables

COUNTS = ("inbound_calls", "calls_in_sla", "tours", "signings")


def agent_scorecard(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per user and UTC month: inbound calls of the parties they owned then and
    those in the service level, completed tours they took part in, and leases
    signed by parties they owned at signing. Months without any are left out."""
    utc_session(spark)
    t = Tables(spark, root)
    # a call can be linked to several parties of one owner and counts once
    calls = (call_facts_frame(t, ctx).filter(F.col("direction") == "in")
             .groupBy("comm_id", F.col("owner_id").alias("user_id"))
             .agg(F.min("created_at").alias("at"), F.max(F.col("in_sla").cast("int")).alias("in_sla")))
    tours = base.tours(t).filter((F.col("state") == "Completed")
                                 & (F.col("appointment_result") == "COMPLETE"))
    tours = tours.select(F.explode(F.array_distinct("user_ids")).alias("user_id"),
                         F.col("completion_date").alias("at"))
    signed = t.lease_contract.filter((F.col("status") == "executed") & F.col("sign_date").isNotNull())
    signed = with_owner(t, signed.select("id", "party_id", F.col("sign_date").alias("at")), "at")

    def counted(df: DataFrame, **counts) -> DataFrame:
        return df.select("user_id", month_start(F.to_date("at")).alias("month"),
                         *(counts.get(c, F.lit(0)).alias(c) for c in COUNTS))

    one = F.lit(1)
    done = (counted(calls, inbound_calls=one, calls_in_sla=F.coalesce("in_sla", F.lit(0)))
            .unionByName(counted(tours, tours=one))
            .unionByName(counted(signed.withColumnRenamed("owner_id", "user_id"), signings=one)))
    totals = (done.filter(F.col("month").isNotNull()).groupBy("user_id", "month")
              .agg(*(F.sum(c).alias(c) for c in COUNTS)))
    users = t.crm_user.select(F.col("id").alias("user_id"), "full_name")
    return totals.join(users, "user_id").select("user_id", "month", "full_name", *COUNTS)
