-- For every message of a party, the previous message and seconds between them.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
l AS (SELECT DISTINCT c.id AS comm_id, c.direction, c.created_at, unnest(c.parties) AS party_id FROM c),
n AS (SELECT l.*, row_number() OVER (PARTITION BY party_id ORDER BY created_at, comm_id) AS rn FROM l)
SELECT a.party_id, a.comm_id, a.created_at, b.comm_id AS prev_id, b.direction AS prev_direction,
  CAST(floor((epoch_us(a.created_at) - epoch_us(b.created_at)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM n a LEFT JOIN n b ON b.party_id = a.party_id AND b.rn = a.rn - 1
