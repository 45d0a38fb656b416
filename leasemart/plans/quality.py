"""Data-quality report over the raw tables: row counts, NULL keys, repeated
keys, fully repeated rows and keys whose rows disagree.

Each table is grouped once by id and by a digest of all its columns (map-side
combining folds exact copies before the shuffle), then the distinct rows are
grouped by id. No text is moved, and only one small row per table ever leaves
the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.sources.tables import SCHEMAS, read_table

CHECKED_TABLES = (
    "property_site", "leasing_party", "party_member", "party_task", "communication_log",
    "unit_inventory", "unit_hold", "lease_quote", "quote_promotion", "lease_contract",
    "screening_request", "screening_response",
)


def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes that together tell the rows of ``df`` apart.

    Hashing skips NULLs, so the pattern of NULLs is hashed as well, and nested
    columns are hashed as JSON text, in which their NULLs show.
    """
    nested = ("array", "struct", "map")
    values = [F.to_json(F.col(f"`{c}`")) if kind.startswith(nested) else F.col(f"`{c}`") for c, kind in df.dtypes]
    missing = [v.isNull() for v in values]
    return [F.xxhash64(F.lit(seed), *values, *missing).alias(f"_digest_{seed}") for seed in (1, 2)]


def table_key_checks(df: DataFrame, name: str, key: str = "id") -> DataFrame:
    """One row of key statistics for ``df`` keyed by ``key``.

    n_rows: all rows; null_keys: rows with a NULL key; duplicate_keys: distinct
    non-NULL keys on more than one row; repeated_rows: rows minus distinct
    whole rows; conflicting_keys: distinct non-NULL keys whose rows differ.
    """
    whole = df.select(key, *row_digest(df)).groupBy(key, "_digest_1", "_digest_2").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), 1))
        .cast("bigint").alias("duplicate_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_variants"), F.lit(0)))
        .cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_variants") > 1), 1))
        .cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def key_checks(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Key statistics for every raw table, one row per table."""
    utc_session(spark)
    parts = [table_key_checks(read_table(spark, root, name), name, SCHEMAS[name].names[0])
             for name in CHECKED_TABLES]
    return reduce(DataFrame.unionByName, parts)
