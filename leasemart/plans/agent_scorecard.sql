-- Per user and UTC month: inbound calls of owned parties, tours and signings.
WITH m AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
k AS (SELECT * FROM party_task QUALIFY row_number() OVER (PARTITION BY id) = 1),
h AS ({{owner_history}}),
calls AS (
  SELECT DISTINCT o.owner_id AS user_id, date_trunc('month', m.created_at) AS month, m.id,
    c.outcome = 'Completed' AND coalesce(
      epoch_us(m.queue_stats.exit_time) - epoch_us(m.queue_stats.entry_time) < 90000000, true) AS in_sla
  FROM ({{owner_at_call_time}}) o JOIN m ON m.id = o.comm_id
  JOIN ({{call_outcomes}}) c ON c.comm_id = m.id
  JOIN leasing_party p ON p.id = o.party_id AND p.workflow_name IN ('newLease', 'renewal')
  WHERE m.direction = 'in'
),
tours AS (
  SELECT DISTINCT id, unnest(user_ids) AS user_id, date_trunc('month', completion_date) AS month
  FROM k WHERE name = 'APPOINTMENT' AND state = 'Completed'
    AND metadata->>'$.appointmentResult' = 'COMPLETE'
),
signed AS (
  SELECT CASE WHEN h.party_id IS NULL THEN p.user_id ELSE h.owner_id END AS user_id,
    date_trunc('month', l.sign_date) AS month
  FROM lease_contract l LEFT JOIN leasing_party p ON p.id = l.party_id
  LEFT JOIN h ON h.party_id = l.party_id AND h.valid_from <= l.sign_date
    AND (h.valid_to IS NULL OR l.sign_date < h.valid_to)
  WHERE l.status = 'executed'
),
e AS (
  SELECT user_id, month, 1 AS i, CAST(coalesce(in_sla, false) AS INTEGER) AS s, 0 AS t, 0 AS g FROM calls
  UNION ALL SELECT user_id, month, 0, 0, 1, 0 FROM tours
  UNION ALL SELECT user_id, month, 0, 0, 0, 1 FROM signed
)
SELECT u.id AS user_id, CAST(e.month AS DATE) AS month, u.full_name, sum(i) AS inbound_calls,
  sum(s) AS calls_in_sla, sum(t) AS tours, sum(g) AS signings
FROM e JOIN crm_user u ON u.id = e.user_id WHERE e.month IS NOT NULL GROUP BY ALL
