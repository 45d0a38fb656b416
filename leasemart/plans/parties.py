"""Party-level helpers that walk or check the raw tables as a whole.

merged_party_roots follows merge pointers with the pointer-doubling operator,
so a chain of any length costs about log2(length) joins rather than one join
per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.operators.graph import chain_ends
from leasemart.sources.tables import Tables


def merged_party_roots(spark: SparkSession, root: str,
                       ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per party, the surviving party at the end of its merge chain and the
    number of merge pointers followed (a pointer to an unknown id ends there)."""
    utc_session(spark)
    p = Tables(spark, root).leasing_party.select("id", "merged_with")
    ends = chain_ends(p, "id", "merged_with")
    return ends.select(F.col("id").alias("party_id"), F.col("end").alias("root_party_id"), "hops")
