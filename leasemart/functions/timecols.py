"""Time column functions: per-row zones, boundary differences, working minutes.

All functions assume the session zone is UTC (see ``leasemart.context.utc_session``);
instants are ``timestamp`` and wall-clock values are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday at midnight; working-minute arithmetic counts whole weeks from it.
_MONDAY_EPOCH = "TIMESTAMP_NTZ'1970-01-05 00:00:00'"

# Working grid: Monday to Saturday, 08:00 through 17:00 inclusive, one tick a minute.
WORK_DAYS_PER_WEEK = 6
WORK_FIRST_MINUTE = 8 * 60
WORK_LAST_MINUTE = 17 * 60
TICKS_PER_DAY = WORK_LAST_MINUTE - WORK_FIRST_MINUTE + 1  # 541


def local_time(ts: Column, zone: Column) -> Column:
    """Wall-clock time of instant ``ts`` in ``zone`` (follows daylight saving)."""
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


def zone_or(zone: Column, fallback: str) -> Column:
    """A row's zone, falling back to the tenant zone when NULL."""
    return F.coalesce(zone, F.lit(fallback))


def local_date(ts: Column, zone: Column) -> Column:
    return F.to_date(local_time(ts, zone))


def boundary_diff(unit: str, start: Column, end: Column) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end``.

    Both sides are truncated to the unit, then subtracted, so 10:00:59 to
    10:01:00 is one minute.
    """
    u = unit.upper()
    return F.timestamp_diff(u, F.date_trunc(u, start), F.date_trunc(u, end))


def micros_since_monday(ts_ntz: Column) -> Column:
    """Microseconds from the Monday epoch to a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.expr(_MONDAY_EPOCH), ts_ntz)


def _ticks_through(minute: Column) -> Column:
    """Working ticks at whole minutes ``<= minute`` (minutes since the Monday epoch)."""
    day = F.floor(minute / 1440)
    week = F.floor(day / 7)
    weekday = day - week * 7  # 0 = Monday
    in_day = minute - day * 1440
    today = F.when(
        weekday < WORK_DAYS_PER_WEEK,
        F.least(F.greatest(in_day - (WORK_FIRST_MINUTE - 1), F.lit(0)), F.lit(TICKS_PER_DAY)),
    ).otherwise(F.lit(0))
    return TICKS_PER_DAY * (WORK_DAYS_PER_WEEK * week + weekday) + today


def working_minutes(start_ntz: Column, end_ntz: Column) -> Column:
    """Whole-minute instants m with start <= m <= end on the working grid.

    A closed form over the weekly calendar: ticks up to floor(end) minus ticks
    up to ceil(start) - 1; 0 when end precedes start. No minute grid is joined.
    """
    us_start = micros_since_monday(start_ntz)
    us_end = micros_since_monday(end_ntz)
    first = F.ceil(us_start / F.lit(60_000_000))
    last = F.floor(us_end / F.lit(60_000_000))
    n = _ticks_through(last) - _ticks_through(first - 1)
    return F.when(start_ntz.isNull() | end_ntz.isNull(), None).otherwise(
        F.greatest(n, F.lit(0)).cast("bigint")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down (floor)."""
    us = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(us / F.lit(1_000_000)).cast("bigint")


def dhms_text(seconds: Column) -> Column:
    """Seconds as 'D days HH:MM:SS' with D unpadded."""
    d = F.floor(seconds / 86400)
    rem = seconds - d * 86400
    h = F.floor(rem / 3600)
    m = F.floor((rem - h * 3600) / 60)
    s = rem - h * 3600 - m * 60
    return F.when(
        seconds.isNotNull(),
        F.format_string("%d days %02d:%02d:%02d", d.cast("long"), h.cast("int"), m.cast("int"),
                        s.cast("int")),
    )


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
