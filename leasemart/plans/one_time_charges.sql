-- One row per lease and named one-time charge, unit and hold deposits excluded.
SELECT l.id AS lease_id, e.key AS fee_id, e.value->>'name' AS name,
  CAST(coalesce(CAST(e.value->>'amount' AS DOUBLE), 0) AS DECIMAL(12,2)) AS amount,
  CAST(coalesce(CAST(e.value->>'quantity' AS INTEGER), 0) AS INTEGER) AS quantity,
  coalesce(e.value->>'feeType', '[feeType missing]') AS fee_type,
  coalesce(e.value->>'displayName', '[displayName missing]') AS display_name,
  coalesce(e.value->>'firstFee', '[isFirstFee missing]') AS is_first_fee
FROM lease_contract l, json_each(l.baseline_data, '$.publishedLease.oneTimeCharges') e
WHERE json_type(l.baseline_data, '$.publishedLease.oneTimeCharges') = 'OBJECT'
  AND e.value->>'name' IS NOT NULL
  AND lower(e.value->>'name') NOT IN ('unitdeposit', 'holddeposit')
