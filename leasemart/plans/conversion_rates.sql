-- Per property and month: signings per contact, tours per contact, signings per tour.
SELECT property_id, month,
  CASE WHEN contacts = 0 THEN 0.0 ELSE signings::DOUBLE / contacts END AS lead_to_sign,
  CASE WHEN contacts = 0 THEN 0.0 ELSE tours::DOUBLE / contacts END AS lead_to_tour,
  CASE WHEN tours = 0 THEN 0.0 ELSE signings::DOUBLE / tours END AS tour_to_sign
FROM ({{funnel_monthly}})
