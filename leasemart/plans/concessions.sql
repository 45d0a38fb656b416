-- One row per lease and concession; absent values are 0.
SELECT l.id AS lease_id, e.key AS concession_id,
  CAST(coalesce(CAST(e.value->>'amount' AS DOUBLE), 0) AS DECIMAL(12,2)) AS amount,
  CAST(coalesce(CAST(e.value->>'amountVariableAdjustment' AS DOUBLE), 0) AS DECIMAL(12,2))
    AS variable_adjustment,
  CAST(coalesce(CAST(l.baseline_data->>'$.quote.recurrenceCount' AS INTEGER), 0) AS INTEGER)
    AS recurrence_count
FROM lease_contract l, json_each(l.baseline_data, '$.publishedLease.concessions') e
WHERE json_type(l.baseline_data, '$.publishedLease.concessions') = 'OBJECT'
