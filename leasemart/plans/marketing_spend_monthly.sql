-- Budget and actual spend per property and month.
SELECT p.id AS property_id, CAST(date_trunc('month', s.reporting_month) AS DATE) AS month,
  coalesce(sum(s.budget), 0) AS budget, coalesce(sum(s.actual), 0) AS actual
FROM ({{import_marketing_spend}}) s JOIN property_site p ON p.name = s.property
WHERE s.reporting_month IS NOT NULL GROUP BY 1, 2
