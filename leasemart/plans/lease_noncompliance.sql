-- Per executed lease, every reason it breaks policy.
WITH x AS (
  SELECT a.*, coalesce(CAST(l.baseline_data->>'$.publishedLease.unitRent' AS DECIMAL(12,2)), 0) AS rent,
    coalesce((SELECT CAST(e.value->>'originalBaseRent' AS DECIMAL(12,2))
              FROM lease_quote q, json_each(q.published_quote_data, '$.leaseTerms') e
              WHERE q.id = l.quote_id AND CAST(e.value->>'termLength' AS INTEGER) = f.promoted_term
              ORDER BY CAST(e.key AS INTEGER) LIMIT 1), 0) AS quoted_rent
  FROM ({{lease_audit}}) a JOIN lease_contract l ON l.id = a.lease_id
  LEFT JOIN ({{quote_facts}}) f ON f.quote_id = l.quote_id
)
SELECT lease_id, party_id, fails AS screening_fails, lease_deposit < quote_deposit AS deposit_below_quote,
  rent < quoted_rent AS rent_below_quote,
  fails OR lease_deposit < quote_deposit OR rent < quoted_rent AS any_noncompliance
FROM x
