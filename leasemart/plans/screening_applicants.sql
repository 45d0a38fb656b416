-- One row per screening request and applicant, with New and revision flags.
SELECT r.id AS request_id, CAST(a.key AS INTEGER) AS position, a.value->>'type' AS type,
  a.value->>'personId' AS person_id, a.value->>'applicantId' AS applicant_id,
  a.value->>'firstName' AS first_name, a.value->>'lastName' AS last_name,
  a.value->>'email' AS email, CAST(a.value->>'grossIncome' AS DOUBLE) AS gross_income,
  r.request_type = 'New' AS is_new,
  r.request_type = 'Modify' AND coalesce((
    SELECT bool_or(d.value->>'prop' IN ('address', 'addressLine', 'applicantId', 'applicants',
      'city', 'dateOfBirth', 'firstName', 'lastName', 'line1', 'line2', 'locality', 'middleName',
      'otherApplicants', 'personId', 'postalCode', 'socSecNumber', 'state', 'tenantId',
      'unparsedAddress', 'zip5'))
    FROM json_each(r.request_data_diff, '$.diff') d), false) AS is_revision
FROM screening_request r, json_each(r.applicant_data, '$.applicants') a
