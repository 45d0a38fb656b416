-- Per party group, the latest message not missed (calls over 15 seconds); ties kept.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
m AS (
  SELECT c.*, CASE WHEN regexp_matches(json_extract_string(message, '$.duration'), '^\d+:\d+$')
      THEN CAST(split_part(json_extract_string(message, '$.duration'), ':', 1) AS INTEGER) * 60
         + CAST(split_part(json_extract_string(message, '$.duration'), ':', 2) AS INTEGER) END AS secs
  FROM c
  WHERE NOT coalesce(CAST(json_extract(message, '$.isMissed') AS BOOLEAN), false)
),
l AS (
  SELECT DISTINCT p.party_group_id, m.id AS comm_id, x.party_id, m.type, m.direction, m.created_at
  FROM m, unnest(m.parties) x(party_id) JOIN leasing_party p ON p.id = x.party_id
  WHERE m.type <> 'Call' OR coalesce(m.secs > 15, false)
)
SELECT party_group_id, comm_id, party_id, type, direction, created_at FROM l
WHERE created_at = (SELECT max(created_at) FROM l l2 WHERE l2.party_group_id = l.party_group_id)
