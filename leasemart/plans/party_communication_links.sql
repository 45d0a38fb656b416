-- One link row per distinct message and element of its parties array.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT id AS comm_id, CAST(i - 1 AS INTEGER) AS position, parties[i] AS party_id, type, direction, created_at
FROM c, range(1, len(parties) + 1) r(i)
