-- Per executed lease, whether it was signed within three days of the tour or well above the quote.
WITH b AS (SELECT party_id, TRY_CAST(metadata->>'$.startDate' AS TIMESTAMPTZ) AS tour_start
           FROM party_task WHERE name = 'APPOINTMENT'
           QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY created_at, id) = 1),
x AS (
  SELECT l.id AS lease_id, l.party_id,
    CAST(coalesce(CAST(l.baseline_data->>'$.publishedLease.unitRent' AS DECIMAL(12,2)), 0)
      - coalesce(CAST(q.published_quote_data->>'$.leaseTerms[0].originalBaseRent' AS DECIMAL(12,2)), 0)
      AS DECIMAL(12,2)) AS rent_gain,
    CAST(coalesce(m.first_tour_local, timezone(m.zone, b.tour_start)) AS DATE) AS tour_day,
    CAST(timezone(m.zone, l.sign_date) AS DATE) AS sign_day
  FROM lease_contract l JOIN ({{party_milestones}}) m ON m.party_id = l.party_id
  LEFT JOIN lease_quote q ON q.id = l.quote_id LEFT JOIN b ON b.party_id = l.party_id
  WHERE l.status = 'executed'
)
SELECT lease_id, party_id, rent_gain, tour_day, CAST(sign_day - tour_day AS INTEGER) AS days_to_sign,
  rent_gain >= 50 OR coalesce(sign_day - tour_day <= 3, false) AS compliant
FROM x
