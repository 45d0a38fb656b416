-- Months in which at least one newLease or renewal party was created.
SELECT DISTINCT CAST(date_trunc('month', CAST(created_local AS DATE)) AS DATE) AS month
FROM ({{party_milestones}})
