-- One row per party and milestone day after 2016-01-01, with 0/1 flags.
WITH m AS ({{party_milestones}}),
t AS (SELECT DISTINCT * FROM party_task),
booked AS (SELECT party_id, min(created_at) AS booked_at FROM t WHERE name = 'APPOINTMENT' GROUP BY party_id),
applied AS (SELECT party_id, min(created_at) AS applied_at FROM screening_request GROUP BY party_id),
d AS (
  SELECT m.party_id, m.property_id, m.reportable, m.zone,
    CAST(m.created_local AS DATE) AS d_created,
    CAST(timezone(m.zone, b.booked_at) AS DATE) AS d_booked,
    CAST(m.first_tour_local AS DATE) AS d_toured,
    CAST(timezone(m.zone, a.applied_at) AS DATE) AS d_applied,
    CAST(m.signed_local AS DATE) AS d_signed,
    CASE WHEN m.signed_local IS NOT NULL THEN m.days_to_close ELSE 0 END AS days_to_close
  FROM m LEFT JOIN booked b ON b.party_id = m.party_id LEFT JOIN applied a ON a.party_id = m.party_id
),
days AS (
  SELECT DISTINCT party_id, day FROM (
    SELECT party_id, d_created AS day FROM d UNION ALL SELECT party_id, d_booked FROM d
    UNION ALL SELECT party_id, d_toured FROM d UNION ALL SELECT party_id, d_applied FROM d
    UNION ALL SELECT party_id, d_signed FROM d)
  WHERE day IS NOT NULL AND day > DATE '2016-01-01'
),
held AS (
  SELECT DISTINCT h.party_id, CAST(timezone(d.zone, h.start_date) AS DATE) AS day
  FROM unit_hold h JOIN d ON d.party_id = h.party_id
)
SELECT d.party_id, d.property_id, x.day,
  CAST(coalesce(d.d_created = x.day, false) AS INTEGER) AS is_contact,
  CAST(coalesce(d.d_booked = x.day, false) AS INTEGER) AS is_tour_scheduled,
  CAST(coalesce(d.d_toured = x.day, false) AS INTEGER) AS is_toured,
  CAST(coalesce(d.d_applied = x.day, false) AS INTEGER) AS is_applied,
  CAST(coalesce(d.d_signed = x.day, false) AS INTEGER) AS is_signed,
  CAST(EXISTS (SELECT 1 FROM held WHERE held.party_id = d.party_id AND held.day = x.day) AS INTEGER) AS is_held,
  CAST(d.days_to_close AS INTEGER) AS days_to_close{{funnel_extra}}
FROM d JOIN days x ON x.party_id = d.party_id
