-- Per executed lease: term, expected end, decision at creation, deposits, compliance failure.
WITH d AS ({{lease_deposits}}),
s AS ({{screening_decision_asof}}),
x AS (
  SELECT d.*, s.decision_at_creation AS decision, p.is_transfer_lease, p.workflow_name,
    TRY_CAST(regexp_extract(d.baseline_data->>'$.quote.leaseTerm', '^(\d+)', 1) AS BIGINT) AS n,
    CAST(CAST(d.baseline_data->>'$.publishedLease.leaseStartDate' AS TIMESTAMPTZ) AS DATE) AS start
  FROM d LEFT JOIN s ON s.lease_id = d.lease_id LEFT JOIN leasing_party p ON p.id = d.party_id
),
y AS (
  SELECT x.*, CAST(CASE WHEN n BETWEEN 1 AND 18 THEN n ELSE 0 END AS INTEGER) AS term_months,
    lease_deposit > 1.4 * quote_deposit AS increased_deposit
  FROM x
)
SELECT lease_id, party_id, term_months,
  CASE WHEN term_months > 0 THEN CAST(start + to_months(term_months) - INTERVAL 1 DAY AS DATE) END
    AS expected_end,
  decision, lease_deposit, quote_deposit, increased_deposit, has_guarantor,
  coalesce(decision = 'approved_with_cond' AND NOT has_guarantor AND NOT increased_deposit, false)
  OR coalesce(decision IN ('declined', 'further_review', 'pending'), false)
  OR (decision IS NULL AND NOT (coalesce(is_transfer_lease, false)
                                AND coalesce(workflow_name = 'renewal', false))) AS fails
FROM y
