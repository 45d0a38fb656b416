"""Rent roll: what every unit brings in today, and what it is offered for.

Leases in force are counted and reduced to one per unit before they meet the
units, so a unit that was let often costs no more than one let once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.plans import base
from leasemart.plans.inventory import inventory_frame
from leasemart.plans.leases import expected_end
from leasemart.sources.tables import Tables

RENT = "decimal(12,2)"


def leases_in_force(t: Tables, ctx: RunContext) -> DataFrame:
    """Per unit with a lease in force on the run day: how many, and the one signed last."""
    day = F.lit(ctx.as_of_utc.date())
    units = t.lease_quote.select(F.col("id").alias("quote_id"), "inventory_id")

    def front(text: str) -> F.Column:
        return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")

    leases = base.leases(t).filter(F.col("status") == "executed").select(
        "quote_id", "party_id", "sign_date", F.col("id").alias("lease_id"), front("lease_start_text").alias("lease_start"),
        F.coalesce(front("lease_end_text"), expected_end()).alias("lease_end"), F.col("unit_rent").cast(RENT).alias("contract_rent"))
    current = leases.filter((F.col("lease_start") <= day) & (F.col("lease_end").isNull() | (F.col("lease_end") >= day)))
    lease = F.struct("lease_id", "party_id", "lease_start", "lease_end", "contract_rent")
    return current.join(units, "quote_id").groupBy("inventory_id").agg(
        F.count("*").alias("n"), F.max_by(lease, F.struct("sign_date", "lease_id")).alias("lease"))


def rent_roll(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per unit, let or not: the lease in force on the run day, its rent, and how
    far today's asking rent lies above it.

    A lease without a readable end runs for its term, or without end if it has
    none. More than one lease in force means that a unit is let twice; the one
    signed last is shown.
    """
    utc_session(spark)
    t = Tables(spark, root)
    units = t.unit_inventory.filter(F.col("type") == "unit").select(F.col("id").alias("inventory_id"), "property_id")
    asking = inventory_frame(t, ctx).select("inventory_id", F.col("monthly_rent").cast(RENT).alias("asking_rent"))
    return (units.join(asking, "inventory_id").join(leases_in_force(t, ctx), "inventory_id", "left")
            .select("inventory_id", "property_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("leases_in_force"), "lease.*",
                    "asking_rent", (F.col("asking_rent") - F.col("lease.contract_rent")).cast(RENT).alias("rent_gap")))
