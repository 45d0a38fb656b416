-- Applicants of each application's latest answered request from 2019 on.
WITH r AS (
  SELECT * FROM screening_request q
  WHERE q.created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND EXISTS (SELECT 1 FROM screening_response s WHERE s.submission_request_id = q.id
                AND s.status = 'Complete')
),
l AS (
  SELECT * FROM r WHERE created_at = (SELECT max(created_at) FROM r r2
                                      WHERE r2.party_application_id = r.party_application_id)
)
SELECT l.party_application_id, l.id AS request_id, a.value->>'applicantId' AS applicant_id,
  a.value->>'personId' AS person_id,
  concat_ws(' ', trim(a.value->>'firstName'), trim(a.value->>'lastName')) AS full_name,
  a.value->>'type' AS type
FROM l, json_each(l.applicant_data, '$.applicants') a
