-- Per lease one-time charge, the amount quoted for the same fee id.
WITH lc AS (
  SELECT l.id AS lease_id, l.quote_id, e.key AS fee_id,
    CAST(CAST(e.value->>'amount' AS DOUBLE) AS DECIMAL(12,2)) AS lease_amount
  FROM lease_contract l, json_each(l.baseline_data, '$.publishedLease.oneTimeCharges') e
  WHERE json_type(l.baseline_data, '$.publishedLease.oneTimeCharges') = 'OBJECT'
),
qc AS (
  SELECT q.id AS quote_id, e.value->>'id' AS fee_id,
    sum(CAST(CAST(e.value->>'amount' AS DOUBLE) AS DECIMAL(12,2))) AS quoted_amount
  FROM lease_quote q,
    json_each(q.published_quote_data, '$.additionalAndOneTimeCharges.oneTimeCharges') e
  WHERE q.published_quote_data IS NOT NULL
  GROUP BY 1, 2
)
SELECT lc.lease_id, lc.fee_id, lc.lease_amount, qc.quoted_amount,
  lc.lease_amount - qc.quoted_amount AS difference
FROM lc LEFT JOIN qc ON qc.quote_id = lc.quote_id AND qc.fee_id = lc.fee_id
