-- Income and latest credit score per current member that a screening request names.
WITH q AS (
  SELECT id, party_id, party_application_id, created_at,
    unnest(CAST(json_extract(applicant_data, '$.applicants[*]') AS JSON[])) AS a FROM screening_request
),
r AS (
  SELECT q.*, m.id AS member_id, m.person_id, a->>'$.type' AS applicant_type,
    try_cast(a->>'$.grossIncome' AS DOUBLE) AS gross_income
  FROM q JOIN party_member m ON m.party_id = q.party_id AND m.end_date IS NULL
    AND replace(m.full_name, ' ', '') = replace(concat(a->>'$.firstName', a->>'$.middleName', a->>'$.lastName'), ' ', '')
),
latest AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY created_at DESC, id DESC) = 1
),
s AS (
  SELECT r.member_id, v.created_at, v.id,
    CASE WHEN json_type(v.raw_response, '$.ApplicantScreening.CreditScore') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN CAST(floor(CAST(v.raw_response->>'$.ApplicantScreening.CreditScore' AS DOUBLE)) AS INT) ELSE 0 END AS credit_score
  FROM r JOIN (SELECT DISTINCT * FROM screening_response WHERE status = 'Complete') v ON v.submission_request_id = r.id
  QUALIFY row_number() OVER (PARTITION BY r.member_id ORDER BY v.created_at DESC, v.id DESC) = 1
)
SELECT latest.member_id, person_id, party_id, party_application_id, applicant_type, gross_income,
  s.credit_score, s.created_at AS scored_at
FROM latest LEFT JOIN s ON s.member_id = latest.member_id
