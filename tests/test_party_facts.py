"""Wide party and unit fact tables: one row per key, and parts that agree
with plain SQL over the raw tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_spark, rows_of_sql
from leasemart.context import DEFAULT_CONTEXT, RunContext
from leasemart.operators.picks import current_record
from leasemart.plans import party_facts as pf
from leasemart.plans.reference_sql import reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_party_facts_one_row_per_milestone_party(spark, root):
    df = pf.party_facts(spark, root)
    con = duck(root)
    n = con.execute(f"SELECT count(*) FROM ({reference_sql('party_milestones', DEFAULT_CONTEXT)})"
                    ).fetchone()[0]
    assert df.count() == n == df.select("party_id").distinct().count()


def test_party_facts_holds_match_sql(spark, root):
    got = rows_of_spark(pf.party_facts(spark, root).filter(F.col("n_holds") > 0)
                        .select("party_id", "n_holds", "open_holds"))
    sql = f"""
    SELECT m.party_id, count(*), sum(CASE WHEN h.end_date IS NULL THEN 1 ELSE 0 END)
    FROM ({reference_sql('party_milestones', DEFAULT_CONTEXT)}) m
    JOIN unit_hold h ON h.party_id = m.party_id GROUP BY 1"""
    assert got == rows_of_sql(duck(root), sql)


def test_latest_screening_matches_sql(spark, root):
    from leasemart.sources.tables import Tables
    got = rows_of_spark(pf.latest_screening(Tables(spark, root))
                        .select("party_id", "screening_decision", "screened_at"))
    sql = """
    WITH r AS (SELECT DISTINCT s.id, s.created_at, s.application_decision, q.party_id
               FROM screening_response s JOIN screening_request q ON q.id = s.submission_request_id
               WHERE s.status = 'Complete')
    SELECT party_id, application_decision, created_at FROM r
    QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY created_at DESC, id DESC) = 1"""
    assert got == rows_of_sql(duck(root), sql)


def test_active_lease_by_unit_one_row_per_unit(spark, root):
    df = pf.active_lease_by_unit(spark, root)
    assert df.count() == df.select("inventory_id").distinct().count()
    assert df.filter(F.col("lease_end").isNull() & (F.col("term_months") > 0)).count() == 0


def test_tour_export_pairs(spark, sf001):
    ctx = RunContext(as_of=dt.datetime(2023, 5, 22, 23), tenant_zone="America/Chicago")
    rows = pf.tour_event_export(spark, sf001, ctx).collect()
    head = [r for r in rows if r.record == "#header"]
    body = [r for r in rows if r.record != "#header"]
    assert [(r.name, r.value) for r in sorted(head, key=lambda r: r.seq)] == [
        ("export", "first_completed_tours"), ("run_date", "2023-05-22")]
    parties = {r.record for r in body}
    assert parties and len(body) == 8 * len(parties)
    assert all(r.value.startswith("2023-05-22") for r in body if r.name == "completed_local")


def test_tour_export_names_the_party_agent(spark, sf001):
    ctx = RunContext(as_of=dt.datetime(2023, 5, 22, 23), tenant_zone="America/Chicago")
    got = {r.record: r.value for r in pf.tour_event_export(spark, sf001, ctx).filter("name = 'agent_id'").collect()}
    agents = dict(duck(sf001).execute("SELECT CAST(id AS VARCHAR), user_id FROM leasing_party").fetchall())
    assert got and got == {party: agents[party] for party in got}


def test_active_lease_party_facts_cover_active_parties(spark, root):
    df = pf.active_lease_party_facts(spark, root)
    n = duck(root).execute("SELECT count(*) FROM leasing_party WHERE workflow_name = 'activeLease'"
                           ).fetchone()[0]
    assert df.count() == n == df.select("party_id").distinct().count()
    assert df.filter(F.col("workflow_name") != "activeLease").count() == 0


def test_party_facts_sales_columns_match_sql(spark, root):
    columns = ["party_id", "initial_channel", "forecast_weight", "fully_qualified", "wants_studio", "wants_two", "wants_unknown",
               "applied_local", "days_tour_to_application", "days_application_to_signing", "days_tour_to_signing",
               "held_manually", "held_automatically", "first_agent_contact_local"]
    got = rows_of_spark(pf.party_facts(spark, root).select(*columns))
    as_of = f"TIMESTAMPTZ '{DEFAULT_CONTEXT.as_of_utc}+00'"
    sql = f"""
    WITH z AS (SELECT l.*, coalesce(s.timezone, '{DEFAULT_CONTEXT.tenant_zone}') AS zone,
                 qualification_questions AS q, coalesce(json_array_length(qualification_questions, '$.numBedrooms'), 0) AS beds
               FROM leasing_party l LEFT JOIN property_site s ON s.id = l.assigned_property_id),
    a AS (SELECT party_id, min(created_at) AS applied FROM screening_request GROUP BY 1),
    h AS (SELECT party_id, bool_or(reason = 'manual') AS manual, bool_or(reason = 'automatic') AS auto FROM unit_hold GROUP BY 1),
    c AS (SELECT p AS party_id, min(created_at) AS first FROM (SELECT *, unnest(parties) AS p FROM communication_log)
          WHERE type = 'ContactEvent' OR (direction = 'out' AND type IN ('Call', 'Email', 'Sms', 'Web'))
            OR (type = 'Call' AND NOT CAST(message->>'$.isMissed' AS BOOLEAN) AND NOT CAST(message->>'$.isVoiceMail' AS BOOLEAN))
          GROUP BY 1),
    x AS (SELECT m.*, z.zone, z.q, z.beds, z.metadata->>'$.firstContactChannel' AS channel, timezone(z.zone, a.applied) AS applied,
            h.manual, h.auto, timezone(z.zone, c.first) AS first_contact,
            date_diff('day', CAST(m.created_local AS DATE), CAST(timezone(z.zone, {as_of}) AS DATE)) AS age
          FROM ({reference_sql('party_milestones', DEFAULT_CONTEXT)}) m JOIN z ON z.id = m.party_id
          LEFT JOIN a ON a.party_id = m.party_id LEFT JOIN h ON h.party_id = m.party_id LEFT JOIN c ON c.party_id = m.party_id)
    SELECT party_id,
      CASE WHEN channel IN ('ContactEvent', 'Walk-in') THEN 'Walk-In' WHEN channel IN ('Sms', 'Call') THEN 'Phone' ELSE 'Digital' END,
      CASE WHEN age > 20 THEN 0.25 WHEN age > 15 THEN 0.5 WHEN age > 10 THEN 0.75 WHEN age <= 10 THEN 1 END,
      coalesce(q->>'$.cashAvailable' IN ('YES', 'NO')
        AND q->>'$.moveInTime' IN ('NEXT_4_WEEKS', 'NEXT_2_MONTHS', 'NEXT_4_MONTHS', 'BEYOND_4_MONTHS')
        AND q->>'$.groupProfile' NOT IN ('', 'NOT_YET_DETERMINED') AND beds > 0, false),
      coalesce(list_contains(CAST(q->'$.numBedrooms' AS VARCHAR[]), 'STUDIO'), false),
      coalesce(list_contains(CAST(q->'$.numBedrooms' AS VARCHAR[]), 'TWO'), false), beds = 0, applied,
      date_diff('day', CAST(first_tour_local AS DATE), CAST(applied AS DATE)),
      date_diff('day', CAST(applied AS DATE), CAST(signed_local AS DATE)),
      date_diff('day', CAST(first_tour_local AS DATE), CAST(signed_local AS DATE)),
      coalesce(manual, false), coalesce(auto, false), first_contact
    FROM x"""
    assert got == rows_of_sql(duck(root), sql)


def test_party_facts_people_and_advice_match_sql(spark, root):
    got = rows_of_spark(pf.party_facts(spark, root).select("party_id", "contact_id", "contact_name", "member_names", "screening_advice"))
    sql = f"""
    WITH m AS (SELECT *, trim(regexp_replace(full_name, ' +', ' ', 'g')) AS name FROM party_member),
    c AS (SELECT party_id, person_id, name FROM m WHERE member_type = 'Resident' QUALIFY row_number() OVER (
            PARTITION BY party_id ORDER BY end_date DESC NULLS FIRST, created_at DESC NULLS LAST, id DESC) = 1),
    n AS (SELECT party_id, coalesce(string_agg(DISTINCT name, ' | ' ORDER BY name), '') AS names FROM m GROUP BY 1),
    r AS (SELECT DISTINCT s.id, s.created_at, s.recommendations, q.party_id
          FROM screening_response s JOIN screening_request q ON q.id = s.submission_request_id WHERE s.status = 'Complete'),
    a AS (SELECT party_id, to_json({{'recommendation(s)': coalesce(
            CAST(json_extract_string(recommendations, '$[*].text') AS VARCHAR[]), [])}}) AS advice
          FROM r QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY created_at DESC, id DESC) = 1)
    SELECT p.party_id, c.person_id, c.name, n.names, CAST(a.advice AS VARCHAR)
    FROM ({reference_sql('party_milestones', DEFAULT_CONTEXT)}) p LEFT JOIN c ON c.party_id = p.party_id
    LEFT JOIN n ON n.party_id = p.party_id LEFT JOIN a ON a.party_id = p.party_id"""
    assert any(r[4] and "[]" not in r[4] for r in got)
    assert got == rows_of_sql(duck(root), sql)


def test_current_record_prefers_open_then_latest(spark):
    rows = [(1, 1, 5, "a"), (1, 2, None, "b"), (1, 3, None, "c"), (2, 1, 9, "d"), (2, 3, 4, "e"), (3, 1, 4, "f"),
            (3, 2, 4, "g"), (4, None, 4, "h"), (4, 0, 4, "i"), (4, 0, 4, "j")]
    df = spark.createDataFrame(rows, "k int, start int, end int, id string")
    assert {(r.k, r.id) for r in current_record(df, "k", "start", "end", "id").collect()} == {
        (1, "c"), (2, "d"), (3, "g"), (4, "j")}
