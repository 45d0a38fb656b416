-- Per party: channels used, message counts and latest inbound time.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
l AS (SELECT DISTINCT c.id, c.type, c.direction, c.created_at, unnest(c.parties) AS party_id FROM c),
a AS (
  SELECT party_id,
    nullif(concat_ws(', ',
      CASE WHEN bool_or(type = 'Call') THEN 'Call' END,
      CASE WHEN bool_or(type = 'Email') THEN 'Email' END,
      CASE WHEN bool_or(type = 'Sms') THEN 'Sms' END), '') AS mix,
    count(*) AS n, count(*) FILTER (WHERE direction = 'in' AND type = 'Call') AS ic,
    max(created_at) FILTER (WHERE direction = 'in') AS last_inbound
  FROM l GROUP BY party_id
)
SELECT p.id AS party_id, coalesce(a.mix, 'Other') AS channel_mix,
  CAST(coalesce(a.n, 0) AS BIGINT) AS n_messages, CAST(coalesce(a.ic, 0) AS BIGINT) AS n_inbound_calls,
  a.last_inbound
FROM leasing_party p LEFT JOIN a ON a.party_id = p.id
