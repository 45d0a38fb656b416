-- The marketing spend upload with its types; lines without a property are left out.
SELECT line_id, property, source, valid_source,
  CAST(try_strptime(trim(reporting_month), '%-m/%-d/%y') AS DATE) AS reporting_month,
  TRY_CAST(replace(budget, ',', '') AS DECIMAL(14,2)) AS budget,
  TRY_CAST(replace(actual, ',', '') AS DECIMAL(14,2)) AS actual, budget_event, notes
FROM marketing_spend_upload WHERE trim(property) <> ''
