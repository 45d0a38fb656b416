-- Applicants linked to members of the request's party by full name without spaces.
SELECT r.id AS request_id, a.value->>'applicantId' AS applicant_id, m.id AS member_id, m.person_id
FROM screening_request r, json_each(r.applicant_data, '$.applicants') a
JOIN party_member m ON m.party_id = r.party_id
  AND replace(m.full_name, ' ', '') = replace(concat_ws('', a.value->>'firstName',
      a.value->>'middleName', a.value->>'lastName'), ' ', '')
