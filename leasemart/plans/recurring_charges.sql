-- One row per lease and additional charge (array element or object entry).
SELECT l.id AS lease_id, e.key AS charge_key,
  coalesce(e.value->>'name', '[name missing]') AS name,
  CAST(coalesce(CAST(e.value->>'amount' AS DOUBLE), 0) AS DECIMAL(12,2)) AS amount,
  coalesce(e.value->>'feeType', '[feeType missing]') AS fee_type,
  coalesce(e.value->>'displayName', '[displayName missing]') AS display_name,
  coalesce(e.value->>'quoteSectionName', '[quoteSectionName missing]') AS section
FROM lease_contract l, json_each(l.baseline_data, '$.publishedLease.additionalCharges') e
WHERE json_type(l.baseline_data, '$.publishedLease.additionalCharges') IN ('ARRAY', 'OBJECT')
