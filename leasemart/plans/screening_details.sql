-- Request-by-response screening detail for the last 14 months.
WITH req AS (
  SELECT *, rank() OVER (PARTITION BY party_id ORDER BY created_at DESC) AS recency_rank
  FROM screening_request WHERE created_at >= {{as_of}} - INTERVAL 14 MONTH
),
rs AS (SELECT DISTINCT * FROM screening_response),
kept AS (
  SELECT * FROM rs WHERE status <> 'Complete'
  UNION ALL
  SELECT * FROM rs WHERE status = 'Complete'
  QUALIFY row_number() OVER (PARTITION BY submission_request_id ORDER BY created_at, id) = 1
),
codes AS (
  SELECT k.id,
    bool_or(e.key IN ('116', '701', '702', '806', '849', '851', '852', '853', '901')
            AND e.value->>'passFail' = 'F') AS fin,
    bool_or(e.key IN ('306', '321', '327', '329', '330', '331', '337', '501')
            AND e.value->>'passFail' = 'F') AS crim
  FROM kept k, json_each(k.criteria_result) e WHERE k.criteria_result IS NOT NULL GROUP BY k.id
)
SELECT req.id AS request_id, kept.id AS response_id, req.party_id, kept.status,
  kept.application_decision AS decision,
  (epoch_us(kept.created_at) - epoch_us(req.created_at)) / 60000000.0 AS latency_minutes,
  CAST((SELECT count(*) FROM json_each(req.applicant_data, '$.applicants') a
        WHERE a.value->>'type' = 'Applicant') AS INTEGER) AS n_applicants,
  CAST((SELECT count(*) FROM json_each(req.applicant_data, '$.applicants') a
        WHERE a.value->>'type' = 'Guarantor') AS INTEGER) AS n_guarantors,
  coalesce(codes.fin, false) AS financial_denial, coalesce(codes.crim, false) AS criminal_denial,
  CAST(req.recency_rank AS INTEGER) AS recency_rank
FROM req LEFT JOIN kept ON kept.submission_request_id = req.id
LEFT JOIN codes ON codes.id = kept.id
