-- Per lease, the latest complete response for its quote at or before creation, and overall.
WITH c AS (
  SELECT DISTINCT r.id AS response_id, r.application_decision, r.created_at, q.quote_id
  FROM screening_response r JOIN screening_request q ON q.id = r.submission_request_id
  WHERE r.status = 'Complete'
),
at_c AS (
  SELECT l.id AS lease_id, c.response_id, c.application_decision FROM lease_contract l
  JOIN c ON c.quote_id = l.quote_id AND c.created_at <= l.created_at
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.created_at DESC, c.response_id DESC) = 1
),
now_c AS (
  SELECT l.id AS lease_id, c.response_id, c.application_decision FROM lease_contract l
  JOIN c ON c.quote_id = l.quote_id
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.created_at DESC, c.response_id DESC) = 1
)
SELECT l.id AS lease_id, l.quote_id, a.response_id AS response_at_creation,
  a.application_decision AS decision_at_creation, n.response_id AS response_now,
  n.application_decision AS decision_now
FROM lease_contract l LEFT JOIN at_c a ON a.lease_id = l.id LEFT JOIN now_c n ON n.lease_id = l.id
