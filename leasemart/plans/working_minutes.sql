-- Working minutes from queue entry to call-back, counted on an explicit minute grid.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
z AS (
  SELECT c.id, coalesce(ps.timezone, {{tenant_zone}}) AS zone, c.queue_stats
  FROM c LEFT JOIN leasing_party p ON p.id = c.parties[1]
         LEFT JOIN property_site ps ON ps.id = p.assigned_property_id
  WHERE c.queue_stats.entry_time IS NOT NULL AND c.queue_stats.call_back_time IS NOT NULL
),
s AS (SELECT id, timezone(zone, queue_stats.entry_time) AS s, timezone(zone, queue_stats.call_back_time) AS e FROM z),
grid AS (
  SELECT m FROM generate_series(TIMESTAMP '2015-12-28 00:00:00', TIMESTAMP '2027-01-04 00:00:00', INTERVAL 1 MINUTE) g(m)
  WHERE isodow(m) <= 6 AND hour(m) * 60 + minute(m) BETWEEN 480 AND 1020
)
SELECT s.id AS comm_id, s.s AS start_local, s.e AS end_local,
  (SELECT count(*) FROM grid WHERE grid.m >= s.s AND grid.m <= s.e) AS working_minutes
FROM s
