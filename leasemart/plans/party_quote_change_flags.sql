-- Per request, whether quote or applicant count changed from the party's previous request.
WITH r AS (
  SELECT id, party_id, quote_id,
    coalesce(json_array_length(applicant_data, '$.applicants'), 0) AS size,
    lag(id) OVER w AS prev_id, lag(quote_id) OVER w AS prev_quote,
    lag(coalesce(json_array_length(applicant_data, '$.applicants'), 0)) OVER w AS prev_size
  FROM screening_request WINDOW w AS (PARTITION BY party_id ORDER BY created_at, id)
)
SELECT id AS request_id, party_id, quote_id,
  CAST(prev_id IS NOT NULL AND quote_id IS NOT NULL
       AND (prev_quote IS NULL OR prev_quote <> quote_id) AS INTEGER) AS quote_changed,
  CAST(prev_id IS NOT NULL AND prev_size <> size AS INTEGER) AS size_changed
FROM r
