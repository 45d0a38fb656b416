-- Per call and linked party, the ownership span that holds the call's time, else
-- the party's current owner.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
calls AS (SELECT id AS comm_id, parties[i] AS party_id, CAST(i - 1 AS INTEGER) AS position,
                 created_at, direction, party_owner AS stamped_owner
          FROM c, range(1, len(parties) + 1) r(i) WHERE type = 'Call'),
h AS ({{owner_history}})
SELECT calls.comm_id, calls.party_id, calls.position, calls.created_at, calls.direction,
       calls.stamped_owner,
       CASE WHEN h.party_id IS NULL THEN p.user_id ELSE h.owner_id END AS owner_id,
       CASE WHEN h.party_id IS NULL THEN p.owner_team ELSE h.owner_team_id END AS owner_team_id,
       h.valid_from AS owner_since
FROM calls LEFT JOIN leasing_party p ON p.id = calls.party_id
LEFT JOIN h ON h.party_id = calls.party_id AND h.valid_from <= calls.created_at
     AND (h.valid_to IS NULL OR calls.created_at < h.valid_to)
