-- Per newLease or renewal party: local creation, close reason, reportable flag,
-- first completed tour, signing and days to close.
WITH p AS (
  SELECT l.*, coalesce(ps.timezone, {{tenant_zone}}) AS zone,
         json_extract_string(l.metadata, '$.firstContactedDate') AS fcd,
         json_extract_string(l.metadata, '$.archiveReasonId') AS arch,
         json_extract_string(l.metadata, '$.closeReasonId') AS clos
  FROM leasing_party l LEFT JOIN property_site ps ON ps.id = l.assigned_property_id
  WHERE l.workflow_name IN ('newLease', 'renewal')
),
t AS (SELECT DISTINCT * FROM party_task),
tour AS (
  SELECT party_id, try_cast(json_extract_string(metadata, '$.endDate') AS TIMESTAMPTZ) AS tour_end,
         row_number() OVER (PARTITION BY party_id ORDER BY created_at, id) AS rn
  FROM t
  WHERE name = 'APPOINTMENT' AND state = 'Completed'
    AND json_extract_string(metadata, '$.appointmentResult') = 'COMPLETE'
),
signed AS (
  SELECT party_id, min(sign_date) AS signed_at FROM lease_contract WHERE status = 'executed' GROUP BY party_id
),
m AS (
  SELECT p.id AS party_id, p.assigned_property_id AS property_id, p.workflow_name,
         timezone(p.zone, coalesce(try_cast(p.fcd AS TIMESTAMPTZ), p.created_at)) AS created_local,
         CASE WHEN p.end_date IS NOT NULL THEN coalesce(p.arch, p.clos) END AS close_reason,
         p.end_date, p.merged_with, p.zone, p.clos AS close_reason_id,
         json_extract_string(p.qualification_questions, '$.moveInTime') AS move_in_time,
         json_extract_string(p.qualification_questions, '$.cashAvailable') AS cash_available,
         timezone(p.zone, tour.tour_end) AS first_tour_local,
         timezone(p.zone, s.signed_at) AS signed_local
  FROM p LEFT JOIN tour ON tour.party_id = p.id AND tour.rn = 1
         LEFT JOIN signed s ON s.party_id = p.id
)
SELECT party_id, property_id, workflow_name, created_local, close_reason,
       NOT (end_date IS NOT NULL AND (merged_with IS NOT NULL OR coalesce(close_reason IN
         ('NO_MEMBERS','MARKED_AS_SPAM','ALREADY_A_RESIDENT','BLOCKED_CONTACT',
          'CLOSED_DURING_IMPORT','INITIAL_HANGUP','NOT_LEASING_BUSINESS'), false))) AS reportable,
       first_tour_local, signed_local,
       CAST(date_diff('day', CAST(created_local AS DATE), CAST(signed_local AS DATE)) + 1 AS INTEGER) AS days_to_close,
       zone, close_reason_id, move_in_time, cash_available
FROM m
