-- One row per lease: promoted term and rent, deposits, term and end, screening decisions, compliance.
WITH x AS (
  SELECT *, baseline_data->'$.publishedLease' AS pub,
    coalesce(TRY_CAST(regexp_extract(baseline_data->>'$.quote.leaseTerm', '^(\d+)', 1) AS INTEGER), 0) AS months
  FROM lease_contract
),
y AS (
  SELECT *, CAST(TRY_CAST(pub->>'$.leaseStartDate' AS TIMESTAMPTZ) AS DATE) AS lease_start,
    CAST(TRY_CAST(pub->>'$.leaseEndDate' AS TIMESTAMPTZ) AS DATE) AS published_end
  FROM x
)
SELECT y.id AS lease_id, y.party_id, y.quote_id, q.inventory_id, y.status, y.created_at, y.sign_date,
  CAST(CAST(pub->>'$.unitRent' AS DOUBLE) AS DECIMAL(12,2)) AS unit_rent, months AS lease_term_months, lease_start,
  coalesce(published_end, CASE WHEN months > 0
    THEN CAST(lease_start + to_months(months) - INTERVAL 1 DAY AS DATE) END) AS lease_end,
  q.promoted_term, q.promoted_rent,
  s.response_at_creation, s.decision_at_creation, s.response_now, s.decision_now,
  a.lease_deposit, a.quote_deposit, a.increased_deposit, a.has_guarantor, a.fails, c.passes
FROM y LEFT JOIN ({{quote_facts}}) q ON q.quote_id = y.quote_id
LEFT JOIN ({{screening_decision_asof}}) s ON s.lease_id = y.id
LEFT JOIN ({{lease_audit}}) a ON a.lease_id = y.id
LEFT JOIN ({{lease_compliance}}) c ON c.lease_id = y.id
