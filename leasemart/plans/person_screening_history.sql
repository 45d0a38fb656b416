-- Per response and reported applicant of its request, with the credit score (0 without a number).
WITH s AS (SELECT DISTINCT * FROM screening_response)
SELECT r.id AS request_id, s.id AS response_id, a.value->>'applicantId' AS applicant_id,
  a.value->>'personId' AS person_id, r.created_at AS sent_at, s.created_at AS received_at,
  s.status, s.application_decision AS decision,
  CAST(CASE WHEN json_type(s.raw_response, '$.ApplicantScreening.CreditScore')
                 IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
            THEN floor(CAST(s.raw_response->>'$.ApplicantScreening.CreditScore' AS DOUBLE))
            ELSE 0 END AS INTEGER) AS credit_score
FROM s JOIN screening_request r ON r.id = s.submission_request_id,
  json_each(r.applicant_data, '$.applicants') a
