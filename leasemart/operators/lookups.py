"""Enrichment from small caller-supplied mapping tables.

Spark broadcasts a mapping when its size is under the session's threshold and
shuffles a larger one, so a big table never goes whole to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def mapping_frame(spark, rows: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """A mapping given as Python rows, all columns text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(list(rows), schema)


def lookup_join(df: DataFrame, mapping: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join ``df`` to ``mapping`` on exact equality of one text column.

    The mapping must hold each key at most once, so every left row stays
    exactly once.
    """
    m = mapping.withColumnRenamed(right_on, "_lookup_key")
    return df.join(m, df[left_on] == m["_lookup_key"], "left").drop("_lookup_key")
