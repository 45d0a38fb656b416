-- Spend against contacts, tours and signings per property, month and source.
WITH s AS (
  SELECT p.id AS property_id, CAST(date_trunc('month', u.reporting_month) AS DATE) AS month,
    coalesce(nullif(lower(trim(u.source)), ''), 'unknown') AS source, sum(u.actual) AS spend
  FROM ({{import_marketing_spend}}) u JOIN property_site p ON p.name = u.property
  WHERE u.reporting_month IS NOT NULL GROUP BY 1, 2, 3
),
c AS (
  SELECT m.property_id, CAST(date_trunc('month', m.created_local) AS DATE) AS month,
    coalesce(nullif(lower(trim(l.metadata->>'$.source')), ''), 'unknown') AS source,
    count(*) AS contacts, count(m.first_tour_local) AS tours, count(m.signed_local) AS signings
  FROM ({{party_milestones}}) m JOIN leasing_party l ON l.id = m.party_id
  WHERE m.reportable GROUP BY 1, 2, 3
)
SELECT property_id, month, source, coalesce(spend, 0) AS spend, coalesce(contacts, 0) AS contacts,
  coalesce(tours, 0) AS tours, coalesce(signings, 0) AS signings,
  CASE WHEN signings > 0 THEN
    -- cents, rounded half up in whole numbers
    CAST((2 * CAST(coalesce(spend, 0) * 100 AS BIGINT) + signings) // (2 * signings) AS DECIMAL(18,2)) / 100
  END AS cost_per_signing
FROM s FULL JOIN c USING (property_id, month, source)
