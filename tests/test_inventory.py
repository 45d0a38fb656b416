"""Inventory facts, the day-partitioned history upsert, and the daily,
monthly and occupancy reports computed from it."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of_spark
from leasemart.context import DEFAULT_CONTEXT, RunContext
from leasemart.plans import inventory as inv
from leasemart.plans.reference_sql import reference_sql
from leasemart.sources.sinks import DuplicateKeyError, merge_partitions
from leasemart.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _expected_history(con, runs, zone):
    """The history as DuckDB sees it: per report day, the snapshot of the last
    run with that day."""
    last = {}
    for r in runs:
        ctx = RunContext(as_of=r, tenant_zone=zone)
        rows = con.execute(reference_sql("inventory_snapshot", ctx)).fetchall()
        if rows:
            last[rows[0][1]] = ctx
    parts = [f"({reference_sql('inventory_snapshot', c)})" for c in last.values()]
    return " UNION ALL ".join(parts)


def test_history_is_last_snapshot_per_day(spark, root):
    con = duck(root)
    runs = inv.default_runs(DEFAULT_CONTEXT)
    h = inv.upsert_history(spark, root, tempfile.mkdtemp(prefix="hist-"), runs, "America/Chicago")
    assert_same(h, con, _expected_history(con, runs, "America/Chicago"), "history")
    assert h.select("report_date").distinct().count() == 3


def test_rerun_of_a_day_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    path = tempfile.mkdtemp(prefix="hist-")
    runs = inv.default_runs(DEFAULT_CONTEXT)
    once = rows_of_spark(inv.upsert_history(spark, root, path, runs, "America/Chicago"))
    again = rows_of_spark(inv.upsert_history(spark, root, path, runs[-1:], "America/Chicago"))
    assert once == again


def test_upsert_keeps_rows_of_other_keys_and_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = spark.createDataFrame([("a", d1, 1), ("b", d1, 1), ("a", d2, 1)], "k string, d date, v int")
    merge_partitions(spark, first, path, ["k", "d"], "d")
    second = spark.createDataFrame([("a", d1, 2), ("c", d1, 2)], "k string, d date, v int")
    merge_partitions(spark, second, path, ["k", "d"], "d")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "d", "v").collect())
    assert got == [("a", d1, 2), ("a", d2, 1), ("b", d1, 1), ("c", d1, 2)]


def test_batch_with_repeated_key_is_refused(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "t")
    d1 = dt.date(2024, 1, 1)
    good = spark.createDataFrame([("a", d1, 1)], "k string, d date, v int")
    merge_partitions(spark, good, path, ["k", "d"], "d")
    bad = spark.createDataFrame([("a", d1, 5), ("a", d1, 6)], "k string, d date, v int")
    with pytest.raises(DuplicateKeyError):
        merge_partitions(spark, bad, path, ["k", "d"], "d")
    assert [tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()] == [("a", 1)]


DAILY_SQL = """
SELECT h.property_id, h.report_date, count(*) AS units,
  count(*) FILTER (WHERE state_class = 'DOM') AS dom,
  count(*) FILTER (WHERE state_class = 'Occupied') AS occupied,
  count(*) FILTER (WHERE state_class = 'Notice') AS notice,
  count(*) FILTER (WHERE state_class = 'Reserved') AS reserved,
  count(*) FILTER (WHERE state_class = 'Vacant') AS vacant,
  count(*) FILTER (WHERE state_class = 'ERROR') AS error,
  count(*) FILTER (WHERE currently_occupied) AS currently_occupied,
  count(*) FILTER (WHERE hold_start IS NOT NULL) AS held,
  count(*) FILTER (WHERE h.state IN ('occupiedNotice', 'occupiedNoticeReserved') AND availability_date < AS_OF + INTERVAL 31 DAY) AS notice_30,
  count(*) FILTER (WHERE h.state IN ('occupiedNotice', 'occupiedNoticeReserved') AND availability_date < AS_OF + INTERVAL 61 DAY) AS notice_60,
  count(*) FILTER (WHERE h.state IN ('occupiedNoticeReserved', 'vacantMakeReadyReserved', 'vacantReadyReserved') AND availability_date < AS_OF + INTERVAL 31 DAY) AS reserved_30,
  count(*) FILTER (WHERE h.state IN ('occupiedNoticeReserved', 'vacantMakeReadyReserved', 'vacantReadyReserved') AND availability_date < AS_OF + INTERVAL 61 DAY) AS reserved_60,
  count(*) FILTER (WHERE h.state = 'vacantReady' AND hold_start IS NULL) AS rentable_now
FROM history h JOIN unit_inventory u ON u.id = h.inventory_id
WHERE u.type = 'unit' AND NOT u.inactive
GROUP BY ALL
"""

OCC_SQL = """
SELECT property_id, report_date,
  CASE WHEN currently_occupied = 0 OR units - dom <= 0 THEN 0.0 ELSE currently_occupied / (units - dom) END AS occupancy,
  CASE WHEN currently_occupied = 0 OR units - dom <= 0 THEN 0.0 ELSE (currently_occupied - notice_30 + reserved_30) / (units - dom) END AS forecast_30,
  CASE WHEN currently_occupied = 0 OR units - dom <= 0 THEN 0.0 ELSE (currently_occupied - notice_60 + reserved_60) / (units - dom) END AS forecast_60,
  (CASE WHEN currently_occupied = 0 OR units - dom <= 0 THEN 0.0 ELSE currently_occupied / (units - dom) END) < 0.95 AS watch_list
FROM daily
"""

MONTHLY_SQL = """
SELECT property_id, date_trunc('month', report_date)::DATE AS month, count(*) AS n_days,
  avg(units) AS units, avg(dom) AS dom, avg(occupied) AS occupied,
  avg(currently_occupied) AS currently_occupied, avg(notice_30) AS notice_30,
  avg(reserved_30) AS reserved_30, avg(rentable_now) AS rentable_now
FROM daily GROUP BY ALL
"""


def test_daily_monthly_occupancy_and_dates(spark, root):
    con = duck(root)
    ctx = DEFAULT_CONTEXT
    runs = inv.default_runs(ctx)
    h = inv.upsert_history(spark, root, tempfile.mkdtemp(prefix="hist-"), runs, ctx.tenant_zone)
    con.execute(f"CREATE TABLE history AS {_expected_history(con, runs, ctx.tenant_zone)}")
    as_of = f"TIMESTAMPTZ '{ctx.as_of_utc.isoformat(sep=' ')}+00'"
    daily = inv.daily_stats_from(h, Tables(spark, root).unit_inventory, ctx)
    assert_same(daily, con, DAILY_SQL.replace("AS_OF", as_of), "daily")
    con.execute(f"CREATE TABLE daily AS {DAILY_SQL.replace('AS_OF', as_of)}")
    assert_same(inv.occupancy_from(daily), con, OCC_SQL, "occupancy")
    assert_same(inv.monthly_stats_from(daily), con, MONTHLY_SQL, "monthly")
    dates = inv.dates_from(h)
    assert_same(dates, con, "SELECT report_date, CAST(row_number() OVER (ORDER BY report_date) AS INTEGER) AS seq, "
                "strftime(report_date, '%Y-') || lpad(CAST(dayofyear(report_date) AS VARCHAR), 3, '0') AS label "
                "FROM (SELECT DISTINCT report_date FROM history)", "dates")


def test_occupancy_example(spark):
    # 100 units, 4 dom, 90 occupied, 5 notices and 3 reservations within 30 days
    row = spark.createDataFrame(
        [("p", dt.date(2024, 1, 1), 100, 4, 90, 5, 3, 5, 3)],
        "property_id string, report_date date, units bigint, dom bigint, currently_occupied bigint, "
        "notice_30 bigint, reserved_30 bigint, notice_60 bigint, reserved_60 bigint")
    r = inv.occupancy_from(row).first()
    assert r.occupancy == pytest.approx(0.9375)
    assert r.forecast_30 == pytest.approx(0.916667, abs=1e-6)
    assert r.watch_list is True


def test_publish_swap_replaces_view(spark):
    daily = spark.createDataFrame([(1,)], "x int")
    from leasemart.sources.sinks import publish_swap
    publish_swap(daily, "swap_probe")
    publish_swap(daily.withColumn("x", F.lit(2)), "swap_probe")
    assert [r.x for r in spark.table("swap_probe").collect()] == [2]
