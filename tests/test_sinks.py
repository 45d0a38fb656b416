"""Insert-only merge: unseen keys are appended, existing rows never change."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import rows_of_spark
from leasemart.sources import sinks
from leasemart.sources.sinks import DuplicateKeyError, insert_missing, publish_swap, superseded, write_bucketed


def test_insert_missing_keeps_existing_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ins-"), "t")
    schema = "k int, name string"
    insert_missing(spark, spark.createDataFrame([(1, "holiday"), (2, None)], schema), path, ["k"])
    batch = spark.createDataFrame([(2, "changed"), (3, None), (4, "x")], schema)
    insert_missing(spark, batch, path, ["k"])
    want = [(1, "holiday"), (2, None), (3, None), (4, "x")]
    assert rows_of_spark(spark.read.parquet(path)) == rows_of_spark(
        spark.createDataFrame(want, schema))
    insert_missing(spark, batch, path, ["k"])
    assert spark.read.parquet(path).count() == 4


def test_insert_missing_refuses_repeated_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ins-"), "t")
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "k int, name string")
    with pytest.raises(DuplicateKeyError):
        insert_missing(spark, rows, path, ["k"])


def test_bucketed_tables_join_without_a_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="buckets-")
    rows = spark.range(500).selectExpr("CAST(id % 120 AS STRING) AS party_id", "id")
    one, two = (write_bucketed(rows.withColumnRenamed("id", c), os.path.join(folder, c), f"bucket_probe_{c}", "party_id")
                for c in ("a", "b"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = one.join(two, "party_id").groupBy("party_id").count()
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sum(r["count"] for r in joined.collect()) == sum(n * n for n in [5] * 20 + [4] * 100)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_versions_of_other_processes_are_listed_and_left(spark, monkeypatch):
    def publish(n):
        return publish_swap(spark.range(n), "version_probe").count()

    assert [publish(1), publish(2)] == [1, 2]
    assert superseded(spark, "version_probe") == []  # this process dropped its first version
    old = sinks.current_version(spark, "version_probe")
    monkeypatch.setattr(sinks, "_THIS_PROCESS", "a later process")
    assert publish(3) == 3
    assert superseded(spark, "version_probe") == [old]
    assert spark.table(old).count() == 2  # a reader that still uses it is not disturbed
    assert publish(4) == 4
    assert superseded(spark, "version_probe") == [old]
