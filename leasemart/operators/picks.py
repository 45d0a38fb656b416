"""Top-1 and top-with-ties per key, expressed as aggregates where possible.

Picking one row per key with ``min_by``/``max_by`` over a struct is a plain
aggregate: Spark combines partial results map-side, so a key that holds a
third of all rows never has to be buffered or sorted in one task. Ties are
kept by aggregating the extreme value first and joining back on it, which is
again an aggregate plus an equi-join that adaptive execution can split when a
key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[str],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Exactly one row per key: the least by ``order`` (NULL order values last).

    ``order`` should end with a unique tie-break column. ``carry`` names the
    columns to return besides the keys (default: all).
    """
    keys = _cols(keys)
    carry = [c for c in (carry or df.columns) if c not in keys]
    parts: list[Column] = []
    for i, c in enumerate(order):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    picked = F.min_by(F.struct(*[F.col(c) for c in carry]), F.struct(*parts))
    out = df.groupBy(*keys).agg(picked.alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in carry])


def last_per_key(df: DataFrame, keys, order: Sequence[str], carry=None) -> DataFrame:
    """Exactly one row per key: the greatest by ``order`` (ties by the last column)."""
    keys = _cols(keys)
    carry = [c for c in (carry or df.columns) if c not in keys]
    parts = []
    for i, c in enumerate(order):
        parts.append(F.col(c).isNotNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    picked = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*parts))
    out = df.groupBy(*keys).agg(picked.alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in carry])


def current_record(df: DataFrame, keys, start: str, end: str, tie: str, carry=None) -> DataFrame:
    """The record per key that holds now, or held last.

    An open record (no ``end``) comes first, then the one that ended last, then
    the one that started last; ``tie`` decides between equals.
    """
    return last_per_key(df.withColumn("_open", F.when(F.col(end).isNull(), True)), keys,
                        ["_open", end, start, tie], carry or df.columns)


def extreme_with_ties(
    df: DataFrame, keys: Sequence[str] | str, col: str, use_max: bool = False
) -> DataFrame:
    """All rows whose ``col`` equals the key's minimum (or maximum); ties kept.

    Aggregates the extreme per key, then joins back on (key, value). Rows with
    a NULL ``col`` never match.
    """
    keys = _cols(keys)
    agg = F.max(col) if use_max else F.min(col)
    best = df.groupBy(*keys).agg(agg.alias("_best"))
    return df.join(best, on=keys, how="inner").filter(F.col(col) == F.col("_best")).drop("_best")


def earliest_without_earlier(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows with no other row of the same key at a strictly earlier ``ts``.

    Ties on the earliest time are all kept; rows with a NULL key are all kept
    (they have no siblings). Replaces a theta self anti-join.
    """
    keyed = df.filter(F.col(key).isNotNull())
    earliest = extreme_with_ties(keyed, key, ts)
    return earliest.unionByName(df.filter(F.col(key).isNull()))
