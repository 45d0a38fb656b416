-- Per property and reporting month: funnel counts over reportable parties and
-- mean and median days to close over all party-days.
WITH f AS ({{funnel_daily_reportable}}),
mo AS ({{reporting_months}}),
r AS (SELECT f.*, CAST(date_trunc('month', day) AS DATE) AS month FROM f)
SELECT property_id, month,
  CAST(sum(CASE WHEN reportable THEN is_contact ELSE 0 END) AS BIGINT) AS contacts,
  CAST(sum(CASE WHEN reportable THEN is_tour_scheduled ELSE 0 END) AS BIGINT) AS tours_scheduled,
  CAST(sum(CASE WHEN reportable THEN is_toured ELSE 0 END) AS BIGINT) AS tours,
  CAST(sum(CASE WHEN reportable THEN is_applied ELSE 0 END) AS BIGINT) AS applications,
  CAST(sum(CASE WHEN reportable THEN is_signed ELSE 0 END) AS BIGINT) AS signings,
  CAST(avg(days_to_close) AS DOUBLE) AS mean_days_to_close,
  CAST(median(days_to_close) AS DOUBLE) AS median_days_to_close
FROM r WHERE month IN (SELECT month FROM mo)
GROUP BY property_id, month
