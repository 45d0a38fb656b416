"""Call and message fact tables against plain SQL over the raw tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_spark, rows_of_sql
from leasemart.plans import calls

DISTINCT_MESSAGES = "(SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_call_facts_rows_and_transfers(spark, root):
    got = rows_of_spark(calls.call_facts(spark, root).select("comm_id", "party_id", "transfers"))
    sql = f"""
    WITH c AS {DISTINCT_MESSAGES},
    l AS (SELECT c.id, unnest(c.parties) AS party_id FROM c WHERE c.type = 'Call'),
    t AS (SELECT transferred_from_comm_id AS id, count(*) AS n FROM c
          WHERE transferred_from_comm_id IS NOT NULL GROUP BY 1)
    SELECT l.id, l.party_id, coalesce(t.n, 0)
    FROM l JOIN leasing_party p ON p.id = l.party_id AND p.workflow_name IN ('newLease', 'renewal')
    LEFT JOIN t ON t.id = l.id"""
    assert got == rows_of_sql(duck(root), sql)


def test_call_facts_seconds_split(spark, root):
    df = calls.call_facts(spark, root)
    bad = df.filter((F.col("talk_seconds") > 0) & (F.col("voicemail_seconds") > 0)).count()
    assert bad == 0
    assert df.filter(F.col("in_sla") & (F.col("direction") != "in")).count() == 0


def test_communication_facts_one_row_per_link(spark, root):
    df = calls.communication_facts(spark, root)
    sql = f"""
    WITH c AS {DISTINCT_MESSAGES}
    SELECT count(*) FROM (SELECT c.id, unnest(c.parties) AS party_id FROM c) l
    JOIN leasing_party p ON p.id = l.party_id"""
    assert df.count() == duck(root).execute(sql).fetchone()[0]
    assert df.count() == df.select("comm_id", "party_id", "position").distinct().count()
