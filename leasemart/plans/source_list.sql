-- Marketing sources named by parties or messages, apart from case and outer spaces.
WITH raw AS (
  SELECT metadata->>'$.source' AS source, 1 AS parties, 0 AS messages FROM leasing_party
  UNION ALL
  SELECT message->>'$.campaignData.source', 0, 1 FROM (SELECT DISTINCT id, message FROM communication_log)
),
n AS (
  SELECT lower(trim(source)) AS source_name, trim(source) AS spelling, sum(parties) AS p, sum(messages) AS m
  FROM raw WHERE trim(source) <> '' GROUP BY ALL
)
SELECT source_name, arg_max(spelling, {'n': p + m, 's': spelling}) AS display_name,
  CAST(sum(p) AS BIGINT) AS n_parties, CAST(sum(m) AS BIGINT) AS n_messages
FROM n GROUP BY source_name
