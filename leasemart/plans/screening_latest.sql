-- Per party, the last request of each run of equal party size in the last 14 months.
WITH r AS (
  SELECT id, party_id, quote_id, created_at,
    CAST(json_array_length(applicant_data, '$.applicants') AS INTEGER) AS size
  FROM screening_request WHERE created_at >= {{as_of}} - INTERVAL 14 MONTH
),
n AS (
  SELECT r.*, lead(size) OVER w AS next_size, lead(id) OVER w AS next_id
  FROM r WINDOW w AS (PARTITION BY party_id ORDER BY created_at, id)
),
s AS (
  SELECT *, row_number() OVER (PARTITION BY party_id ORDER BY created_at DESC, id DESC) AS rank
  FROM n WHERE next_id IS NULL OR next_size IS DISTINCT FROM size
),
lr AS (
  SELECT * FROM screening_response
  QUALIFY row_number() OVER (PARTITION BY submission_request_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT s.party_id, s.id AS request_id, s.size, CAST(s.rank AS INTEGER) AS rank,
  lr.id AS response_id, lr.status, lr.application_decision AS decision,
  coalesce(EXISTS (SELECT 1 FROM quote_promotion p WHERE p.quote_id = s.quote_id
                   AND p.created_at > lr.created_at), false) AS promoted_after_result
FROM s LEFT JOIN lr ON lr.submission_request_id = s.id
