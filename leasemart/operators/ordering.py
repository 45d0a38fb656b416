"""Global order and running numbers over tables of any size.

A window without a partition key sends the whole table to one task. Here rows
are dealt out by ranges of the sort key instead, each task sorts its own range,
and only the sizes of the ranges are added up to find where each one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasemart.context import written

_RANGE = 33  # bits of monotonically_increasing_id that count rows within a range


def numbered(rows: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """``rows`` with a running number from 1 in the given order, in column ``name``.

    Rows that tie in all of ``order`` get different numbers, in any order. The
    sorted rows are written once, so the numbers stay the same however often
    the result is read. ``rows`` is evaluated twice, first to find the ranges;
    pass written rows if they are costly.
    """
    place, part, before, size = (f"{name}_{x}" for x in ("place", "range", "before", "size"))
    kept = written(rows.orderBy(*order).withColumn(place, F.monotonically_increasing_id()), "sorted-rows")
    ranges = kept.groupBy(F.shiftright(place, _RANGE).alias(part)).agg(F.count("*").alias(size))
    # one short row for each range, so a single window over them is small
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(part, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(before))
    return (kept.withColumn(part, F.shiftright(place, _RANGE)).join(F.broadcast(starts), part)
            .withColumn(name, F.col(before) + F.col(place).bitwiseAND((1 << _RANGE) - 1) + 1)
            .select(*(F.col(f"`{c}`") for c in rows.columns), name))
