"""Texts of durations, terms and metadata that callers typed by hand; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from leasemart.functions.payloads import mmss_seconds
from leasemart.plans.leases import term_months
from leasemart.plans.party_facts import has_payment_plan
from leasemart.streaming.message_counts import current_counts, start_counts
from leasemart.sources.tables import SCHEMAS


def column(spark, texts, make):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(make(F.col("t"))).collect()]


def test_malformed_durations_are_null(spark):
    texts = ["01:30", "123456789012:30", "999999999:59", "x", "", None, "1:2:3"]
    assert column(spark, texts, mmss_seconds) == [90, None, None, None, None, None, None]


def test_terms_of_any_length_count(spark):
    assert column(spark, ["24 months", "12", "month to month", None, "99999999999 months"], term_months) == [24, 12, 0, 0, 0]


def test_payment_plan_is_read_from_metadata(spark):
    texts = ['{"activatePaymentPlanDate": "2024-02-01"}', '{"activatePaymentPlanDate": null}', "{}", "not json"]
    assert column(spark, texts, lambda _: has_payment_plan("t")) == [True, False, False, False]


def test_a_backlog_out_of_order_is_counted_whole(spark, tmp_path):
    for i, day in enumerate([dt.datetime(2024, 6, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]):
        row = {f.name: None for f in SCHEMAS["communication_log"]} | {
            "id": f"m{i}", "type": "Sms", "direction": "in", "created_at": day}
        spark.createDataFrame([tuple(row.values())], SCHEMAS["communication_log"]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "log"))
    start_counts(spark, str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    assert current_counts(spark, str(tmp_path / "out")).count() == 3
