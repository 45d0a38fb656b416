-- Per application and party make-up, the first request with a quote and a
-- transaction number, with result latency, first-answer failure and the
-- quote's first promotion.
WITH r AS (
  SELECT q.*,
    CAST((SELECT count(*) FROM json_each(q.applicant_data, '$.applicants') a
          WHERE a.value->>'type' = 'Applicant') AS VARCHAR) || 'A' ||
    CAST((SELECT count(*) FROM json_each(q.applicant_data, '$.applicants') a
          WHERE a.value->>'type' = 'Guarantor') AS VARCHAR) || 'G' AS makeup
  FROM screening_request q
  WHERE quote_id IS NOT NULL AND trim(coalesce(transaction_number, '')) <> ''),
f AS (SELECT * FROM r QUALIFY row_number() OVER (
        PARTITION BY party_application_id, makeup ORDER BY created_at, id) = 1),
s AS (SELECT DISTINCT * FROM screening_response),
fr AS (SELECT submission_request_id, status FROM s QUALIFY row_number() OVER (
        PARTITION BY submission_request_id ORDER BY created_at, id) = 1),
res AS (SELECT submission_request_id, min(created_at) AS first_result_at FROM s
        WHERE status = 'Complete' GROUP BY 1),
p AS (SELECT quote_id, created_at, promotion_status, term_length FROM quote_promotion
      QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY created_at, id) = 1),
j AS (SELECT f.*, fr.status AS first_response_status, res.first_result_at,
             (epoch_us(res.first_result_at) - epoch_us(f.created_at)) / 60000000.0 AS latency_minutes,
             p.created_at AS first_promotion_at, p.promotion_status AS first_promotion_status,
             p.term_length AS first_promotion_term
      FROM f LEFT JOIN fr ON fr.submission_request_id = f.id
      LEFT JOIN res ON res.submission_request_id = f.id
      LEFT JOIN p ON p.quote_id = f.quote_id)
SELECT party_application_id, makeup, party_id, id AS request_id, quote_id, transaction_number,
  created_at AS requested_at, first_result_at, latency_minutes,
  CASE WHEN first_result_at IS NULL THEN 'no result'
       WHEN latency_minutes < 60 THEN 'under 1h' WHEN latency_minutes < 240 THEN '1-4h'
       WHEN latency_minutes < 1440 THEN '4-24h' WHEN latency_minutes < 4320 THEN '1-3d'
       ELSE '3d and over' END AS latency_bucket,
  coalesce(first_response_status IN ('Error', 'Blocked'), false) AS failed_first_attempt,
  first_response_status, first_promotion_at, first_promotion_status, first_promotion_term
FROM j
