-- Per executed lease: unit deposit on the lease, quoted amount of those fees, guarantor flag.
WITH dep AS (
  SELECT l.id AS lease_id, l.quote_id, e.key AS fee_id,
    CAST(CAST(e.value->>'amount' AS DOUBLE) AS DECIMAL(12,2)) AS amount
  FROM lease_contract l, json_each(l.baseline_data, '$.publishedLease.oneTimeCharges') e
  WHERE json_type(l.baseline_data, '$.publishedLease.oneTimeCharges') = 'OBJECT'
    AND lower(e.value->>'name') = 'unitdeposit'
),
qc AS (
  SELECT q.id AS quote_id, e.value->>'id' AS fee_id,
    CAST(CAST(e.value->>'amount' AS DOUBLE) AS DECIMAL(12,2)) AS amount
  FROM lease_quote q,
    json_each(q.published_quote_data, '$.additionalAndOneTimeCharges.oneTimeCharges') e
  WHERE q.published_quote_data IS NOT NULL
)
SELECT l.id AS lease_id, l.party_id, l.quote_id, l.baseline_data,
  CAST(coalesce((SELECT sum(amount) FROM dep WHERE dep.lease_id = l.id), 0) AS DECIMAL(12,2))
    AS lease_deposit,
  CAST(coalesce((SELECT sum(qc.amount) FROM dep JOIN qc ON qc.quote_id = dep.quote_id
                 AND qc.fee_id = dep.fee_id WHERE dep.lease_id = l.id), 0) AS DECIMAL(12,2))
    AS quote_deposit,
  EXISTS (SELECT 1 FROM party_member m WHERE m.party_id = l.party_id
          AND m.member_type = 'Guarantor' AND m.end_date IS NULL) AS has_guarantor
FROM lease_contract l WHERE l.status = 'executed'
