-- Per property and signing month: mean, median and sample stddev of days to sign.
WITH m AS ({{party_milestones}})
SELECT property_id, CAST(date_trunc('month', CAST(signed_local AS DATE)) AS DATE) AS sign_month,
  count(*) AS n_parties,
  CAST(avg(date_diff('day', CAST(created_local AS DATE), CAST(signed_local AS DATE))) AS DOUBLE) AS mean_days,
  CAST(median(date_diff('day', CAST(created_local AS DATE), CAST(signed_local AS DATE))) AS DOUBLE) AS median_days,
  CAST(stddev_samp(date_diff('day', CAST(created_local AS DATE), CAST(signed_local AS DATE))) AS DOUBLE) AS stddev_days
FROM m GROUP BY 1, 2
