-- Answered runs of waiting inbound messages, with a minute grid for working minutes.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
l AS (
  SELECT c.id, c.direction, c.created_at, x.party_id, coalesce(ps.timezone, {{tenant_zone}}) AS zone,
    coalesce(CAST(json_extract(c.message, '$.isMissed') AS BOOLEAN), false) AS missed,
    coalesce(CAST(json_extract(c.message, '$.isVoiceMail') AS BOOLEAN), false) AS vm,
    CASE WHEN regexp_matches(json_extract_string(c.message, '$.duration'), '^\d+:\d+$')
      THEN CAST(split_part(json_extract_string(c.message, '$.duration'), ':', 1) AS INTEGER) * 60
         + CAST(split_part(json_extract_string(c.message, '$.duration'), ':', 2) AS INTEGER) END AS secs
  FROM c, unnest(c.parties) x(party_id)
  JOIN leasing_party p ON p.id = x.party_id
  LEFT JOIN property_site ps ON ps.id = p.assigned_property_id
  WHERE c.type <> 'ContactEvent'
),
f AS (
  SELECT *, direction = 'in' AND NOT (NOT missed AND NOT vm AND coalesce(secs > 0, false)) AS waiting,
    timezone(zone, created_at) AS t_local,
    row_number() OVER (PARTITION BY party_id ORDER BY created_at, id) AS rn
  FROM l
),
starts AS (
  SELECT a.* FROM f a LEFT JOIN f b ON b.party_id = a.party_id AND b.rn = a.rn - 1
  WHERE a.waiting AND NOT coalesce(b.waiting, false)
),
pairs AS (
  SELECT s.party_id, s.id AS in_id, o.id AS out_id, s.t_local AS in_time, o.t_local AS out_time, s.missed
  FROM starts s JOIN f o ON o.party_id = s.party_id AND o.rn = (
    SELECT min(rn) FROM f x WHERE x.party_id = s.party_id AND x.rn > s.rn AND NOT x.waiting)
),
grid AS (
  SELECT m FROM generate_series(TIMESTAMP '2015-12-28 00:00:00', TIMESTAMP '2027-01-04 00:00:00', INTERVAL 1 MINUTE) g(m)
  WHERE isodow(m) <= 6 AND hour(m) * 60 + minute(m) BETWEEN 480 AND 1020
)
SELECT party_id, in_id, out_id, in_time, out_time,
  CAST(floor((epoch_us(out_time) - epoch_us(in_time)) / 1000000.0) AS BIGINT) AS seconds,
  CAST(ceil(floor((epoch_us(out_time) - epoch_us(in_time)) / 1000000.0) / 60.0) AS BIGINT) AS minutes,
  (SELECT count(*) FROM grid WHERE grid.m >= in_time AND grid.m <= out_time) AS working_minutes,
  missed AS is_missed
FROM pairs
