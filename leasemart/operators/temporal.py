"""Temporal joins: as-of join, previous row, point in interval and overlapping spans.

Spark has no native as-of join. Joining each left row to every earlier right
row of its key and ranking would emit all pairs within a key, and one window
over a whole key would put a hot key (a party holding a tenth of all messages)
into one task. The as-of join here works in two levels instead:

1. Both sides are cut into (key, time bucket) groups, one day by default. In
   each group the latest right row is carried forward to the left rows with
   ``last(..., ignorenulls)`` over a window ordered by time: one sort per
   group, linear in its rows, no pairs.
2. Left rows whose bucket holds no earlier right row take the last right row
   of the newest earlier bucket of their key. That comes from a summary with
   one row per (key, bucket) -- its size grows with the time span, not with
   the rows -- carried forward the same way, and joined back on
   (key, bucket), which matches the partitioning of level 1.

A hot key is thus spread over as many tasks as it has buckets. The groups of
level 1 are written once, and both levels read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasemart.context import written

DAY_SECONDS = 86400


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    left_id: str | None,
    right_id: str | None,
    right_cols: Sequence[str],
    prefix: str = "asof_",
    bucket_seconds: int = DAY_SECONDS,
    strict: bool = False,
    forward: bool = False,
) -> DataFrame:
    """For each left row, the latest right row of the same key with time <= left time.

    Ties on the right time are broken by the greatest ``right_id``. Left rows
    without a match (or with a NULL key or time) get NULL right columns.
    Returns the left columns plus ``prefix + c`` for ``right_id`` (when given)
    and ``right_cols``.

    With ``strict`` the match must come strictly before the left row in the
    order (time, id), comparing ``left_id`` with ``right_id``: joining a table
    to itself this way gives each row its previous row within the key.

    With ``forward`` the match is the earliest right row at or after the left
    row instead (strictly after with ``strict``; ties on time go to the least
    ``right_id``).
    """
    rcols = ([right_id] if right_id else []) + [c for c in right_cols if c != right_id]
    payload = F.struct(*[F.col(c) for c in rcols])
    r_type = right.select(payload.alias("p")).schema["p"].dataType
    lcols = left.columns
    l_struct = F.struct(*[F.col(c) for c in lcols])
    l_type = left.select(l_struct.alias("p")).schema["p"].dataType
    rid = F.col(right_id).cast("string") if right_id else F.lit(None).cast("string")

    if strict:
        # the left row takes its own place in the (time, id) order and sorts
        # before a right row of equal time and id
        l_rid, l_side_no, r_side_no = F.col(left_id).cast("string"), 0, 1
    else:
        l_rid, l_side_no, r_side_no = F.lit(None).cast("string"), 1, 0
    l_side = left.select(
        F.col(key).alias("_k"), F.col(left_ts).alias("_t"),
        _bucket(left_ts, bucket_seconds).alias("_b"), F.lit(l_side_no).alias("_side"),
        l_rid.alias("_rid"),
        l_struct.alias("_l"), F.lit(None).cast(r_type).alias("_r"),
    )
    r_side = right.filter(F.col(key).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_ts).alias("_t"),
        _bucket(right_ts, bucket_seconds).alias("_b"), F.lit(r_side_no).alias("_side"),
        rid.alias("_rid"), F.lit(None).cast(l_type).alias("_l"), payload.alias("_r"),
    )

    # level 1: within each (key, bucket); unless strict, right rows sort
    # before left rows at the same instant, so "at or before" holds
    # (forward: the same with time and id descending)
    t_col = F.col("_t").desc_nulls_last() if forward else F.col("_t").asc_nulls_first()
    rid_col = F.col("_rid").desc() if forward else F.col("_rid").asc()
    order = [rid_col, F.col("_side")] if strict else [F.col("_side"), rid_col]
    w = (Window.partitionBy("_k", "_b")
         .orderBy(t_col, *order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    windowed = written(l_side.unionByName(r_side)
                       .withColumn("_m", F.last("_r", ignorenulls=True).over(w)), "asof-groups")
    inner = windowed.filter(F.col("_side") == l_side_no)

    # level 2: per (key, bucket), the bucket's last right row (forward: its
    # first) and whether it holds left rows
    is_right = F.col("_side") == r_side_no
    order_key = F.when(is_right, F.struct("_t", "_rid"))
    pick = F.min_by if forward else F.max_by
    summary = windowed.groupBy("_k", "_b").agg(
        pick("_r", order_key).alias("_r"),
        F.max((~is_right).cast("int")).alias("_has_left"))
    # carried to the buckets of left rows that come after it (forward: before
    # it). A bucket's own right row must not reach its own left rows here, so
    # the carry looks at earlier buckets only.
    b_col = F.col("_b").desc() if forward else F.col("_b").asc()
    wb = (Window.partitionBy("_k").orderBy(b_col)
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = (summary.withColumn("_p", F.last("_r", ignorenulls=True).over(wb))
               .filter(F.col("_has_left") == 1)
               .select("_k", "_b", "_p"))

    joined = inner.join(carried, ["_k", "_b"], "left")
    best = F.coalesce(F.col("_m"), F.col("_p"))
    valid = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    return joined.select(
        *[F.col("_l")[c].alias(c) for c in lcols],
        *[F.when(valid, best[c]).alias(prefix + c) for c in rcols],
    )


def point_in_interval_join(
    facts: DataFrame, spans: DataFrame, key: str, ts: str, start: str, end: str,
    span_cols: Sequence[str] | None = None, prefix: str = "",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Left join of each fact to the span of its key with start <= ts < end.

    Spans must not overlap within a key (a NULL end is open); empty spans
    (end <= start) hold nothing and are dropped. Then the span holding
    ``ts``, if any, is the latest span starting at or before ``ts``,
    so this is an as-of join on the start followed by a check of the end: no
    pairs of facts and spans are formed, whatever the number of spans per key.
    Returns the fact columns plus ``prefix + c`` for ``start``, ``end`` and
    ``span_cols`` (NULL where no span holds the fact).
    """
    cols = [start, end] + [c for c in (span_cols or []) if c not in (start, end)]
    tmp = "_span_"
    spans = spans.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
    at = asof_join(facts, spans, key=key, left_ts=ts, right_ts=start, left_id=None,
                   right_id=None, right_cols=cols, prefix=tmp,
                   bucket_seconds=bucket_seconds)
    inside = F.col(tmp + start).isNotNull() & (
        F.col(tmp + end).isNull() | (F.col(ts) < F.col(tmp + end)))
    return at.select(
        *facts.columns,
        *[F.when(inside, F.col(tmp + c)).alias(prefix + c) for c in cols],
    )


def previous_in_key(rows: DataFrame, key: str, ts: str, row_id: str, cols: Sequence[str],
                    prefix: str = "prev_", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``rows`` with the columns ``cols`` of the row before each, by ``ts`` and ``row_id`` within ``key``.

    Rows look back within their (key, time bucket) group, and the groups are
    written once. Only the first row of each group then needs the last row of an
    earlier group, which a summary of one row per group tells. The first row of
    a key gets NULLs.
    """
    group = Window.partitionBy(key, "_bucket").orderBy(ts, row_id)
    kept = written(rows.withColumn("_bucket", _bucket(ts, bucket_seconds))
                   .withColumn("_previous", F.lag(F.struct(*cols)).over(group)), "previous-rows")
    last = kept.groupBy(key, "_bucket").agg(F.max_by(F.struct(*cols), F.struct(ts, row_id)).alias("_last"))
    carried = last.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carried"))
    first = kept.filter("_previous IS NULL").join(carried, [key, "_bucket"], "left").withColumn("_previous", F.col("_carried"))
    return kept.filter("_previous IS NOT NULL").unionByName(first.drop("_carried")).select(
        *rows.columns, *(F.col(f"_previous.{c}").alias(prefix + c) for c in cols))


SPAN_LEVELS = 17  # the longest block of days is 2 ** 16 days, so spans may reach from 1970 to 2149


def _blocks(first: Column, last: Column) -> Column:
    """The fewest blocks that cover the days from ``first`` to ``last``: an array of level and block.

    A block of level k is a run of 2 ** k days that starts at a multiple of its
    length. Any span needs two of each level at most.
    """
    found = []
    for level in range(SPAN_LEVELS):
        # what shorter blocks leave over: from start on, and before end
        start, end = F.ceil(first / (1 << level)), F.floor((last + 1) / (1 << level))
        inner = start + F.pmod(start, F.lit(2))
        found += [F.struct(F.lit(level).alias("level"), F.when(fits, block).alias("block")) for fits, block in (
            ((start < end) & (inner > start), start), ((inner < end) & (F.pmod(end, F.lit(2)) == 1), end - 1))]
    return F.filter(F.array(*found), lambda x: x["block"].isNotNull())


def spans_at(points: DataFrame, spans: DataFrame, key: str, ts: str, start: str, end: str) -> DataFrame:
    """Each point with every span of its key that holds it: start <= ts < end.

    Spans of a key may overlap; a NULL end is open, and a span that ends at or
    before its start holds nothing. Every span is filed under a few blocks of
    days that cover it, and every point under the blocks of each length that hold
    its day. They meet in the one block that both have, so no other pairs are
    formed but those that the first and the last day of a span rule out. A key
    with many spans is dealt out by block. Points without a span, a key or a time
    give no row. The columns of both must differ but for ``key``.
    """
    last_day = F.lit((1 << SPAN_LEVELS - 1) - 1)
    day = F.least(_bucket(ts, DAY_SECONDS), last_day)
    until = F.least(F.coalesce(_bucket(end, DAY_SECONDS), last_day), last_day)
    filed = spans.filter(F.col(end).isNull() | (F.col(end) > F.col(start))).select(
        "*", F.inline(_blocks(_bucket(start, DAY_SECONDS), until)))
    levels = [F.struct(F.lit(k).alias("level"), F.floor(day / (1 << k)).alias("block")) for k in range(SPAN_LEVELS)]
    asked = points.filter(F.col(ts).isNotNull()).select("*", F.inline(F.array(*levels)))
    return asked.join(filed, [key, "level", "block"]).drop("level", "block").filter(
        (F.col(start) <= F.col(ts)) & (F.col(end).isNull() | (F.col(ts) < F.col(end))))
