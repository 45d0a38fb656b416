"""Property access: grants, filtered reports and views that follow the reader."""

from __future__ import annotations

from leasemart.context import DEFAULT_CONTEXT
from leasemart.plans import access, funnel
from leasemart.sources.tables import Tables


def test_reports_show_only_granted_properties(spark, sf001):
    granted = access.grants(Tables(spark, sf001), DEFAULT_CONTEXT)
    report = funnel.conversion_rates(spark, sf001).persist()
    seen = {}
    for r in granted.collect():
        seen.setdefault(r.principal, set()).add(r.property_id)
    assert DEFAULT_CONTEXT.admin_email not in seen
    everyone = sorted(seen, key=lambda p: len(seen[p]))
    for principal in (everyone[0], everyone[-1], "nobody@staff.example.org"):
        rows = access.limited_to(report, principal, granted).collect()
        want = [r for r in report.collect() if r.property_id in seen.get(principal, set())]
        assert sorted(rows) == sorted(want)
    assert access.limited_to(report, everyone[-1], granted).count() > 0


def test_view_shows_each_reader_their_own_properties(spark):
    """Made-up grants: one for the account that runs the test, one for somebody else."""
    me = spark.sql("SELECT current_user()").first()[0]
    granted = spark.createDataFrame([(me, "p1"), ("other", "p2"), (me, "p1")], "principal string, property_id string")
    report = spark.createDataFrame([("p1", 1), ("p2", 2), (None, 3), ("p1", 4)], "property_id string, n int")
    view = access.publish_limited(report, "limited_probe", granted)
    assert sorted(r.n for r in view.collect()) == [1, 4]
    access.publish_limited(report.withColumn("n", report.n * 10), "limited_probe", granted)
    assert sorted(r.n for r in spark.table("limited_probe").collect()) == [10, 40]
