-- One first tour per party by start, with the number of tours tied on that start.
WITH t AS (
  SELECT DISTINCT id, party_id, try_cast(json_extract_string(metadata, '$.startDate') AS TIMESTAMPTZ) AS s,
    json_extract_string(metadata, '$.inventories[0]') AS unit0
  FROM party_task WHERE name = 'APPOINTMENT'
),
v AS (SELECT * FROM t WHERE s IS NOT NULL),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY s, id) = 1)
SELECT f.party_id, f.id AS first_tour_id, f.s AS first_start,
  (SELECT count(DISTINCT id) FROM v WHERE v.party_id = f.party_id AND v.s = f.s) AS n_tied,
  f.unit0 AS first_unit
FROM f
