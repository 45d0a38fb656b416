-- Per executed lease, whether the first screening of its quote was met.
WITH d AS ({{lease_deposits}}),
rq AS (
  SELECT quote_id, id FROM screening_request WHERE quote_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY created_at, id) = 1
),
rs AS (
  SELECT submission_request_id, id, application_decision, recommendations
  FROM (SELECT DISTINCT * FROM screening_response) WHERE status = 'Complete'
  QUALIFY row_number() OVER (PARTITION BY submission_request_id ORDER BY created_at, id) = 1
),
x AS (
  SELECT d.*, rq.id AS request_id, rs.id AS response_id, rs.application_decision AS decision,
    lower(coalesce((SELECT string_agg(e.value->>'text', chr(10))
                    FROM json_each(rs.recommendations) e), '')) AS advice
  FROM d LEFT JOIN rq ON rq.quote_id = d.quote_id
  LEFT JOIN rs ON rs.submission_request_id = rq.id
)
SELECT lease_id, request_id, response_id, decision,
  CASE WHEN response_id IS NULL THEN false
       WHEN decision = 'approved' THEN true
       WHEN decision = 'declined' THEN false
       WHEN decision = 'Guarantor Required' THEN has_guarantor
       WHEN decision IN ('approved_with_cond', 'further_review') THEN
         CASE WHEN contains(advice, 'additional deposit') THEN lease_deposit > quote_deposit
              WHEN contains(advice, 'guarantor') THEN has_guarantor
              ELSE true END
       ELSE true END AS passes
FROM x
