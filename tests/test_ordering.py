"""Running numbers and ordered output over several partitions."""

from __future__ import annotations

import csv
import datetime as dt
import random

from pyspark.sql import functions as F

from leasemart.context import RunContext
from leasemart.operators.ordering import numbered
from leasemart.plans import party_facts


def test_numbers_follow_the_order_across_partitions(spark):
    rnd = random.Random(1)
    values = [rnd.choice([None, *range(40)]) for _ in range(5_000)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = numbered(rows, [F.desc_nulls_last("v"), F.asc("id")], "n")
        got = {r.id: r.n for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    order = sorted(range(5_000), key=lambda i: (values[i] is None, -(values[i] or 0), i))
    assert got == {i: k + 1 for k, i in enumerate(order)}
    assert numbered(rows.limit(0), [F.col("id")]).count() == 0


def test_export_is_written_in_order_with_its_header_first(spark, sf001, tmp_path):
    ctx = RunContext(as_of=dt.datetime(2023, 5, 22, 23), tenant_zone="America/Chicago")
    party_facts.tour_event_export(spark, sf001, ctx).select("record", "seq", "name", "value").write.csv(str(tmp_path / "out"))
    parts = sorted((tmp_path / "out").glob("part-*"))
    lines = [line[:2] for p in parts for line in csv.reader(p.read_text().splitlines(), escapechar="\\")]
    assert [x for x, _ in lines[:2]] == ["#header", "#header"]
    body = [(x, int(n)) for x, n in lines[2:]]
    assert len(body) >= 8 and body == sorted(body)
