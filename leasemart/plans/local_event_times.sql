-- Each message's wall-clock time in its first party's property zone.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
z AS (
  SELECT c.id, c.created_at, coalesce(ps.timezone, {{tenant_zone}}) AS zone
  FROM c LEFT JOIN leasing_party p ON p.id = c.parties[1]
         LEFT JOIN property_site ps ON ps.id = p.assigned_property_id
)
SELECT id AS comm_id, zone, timezone(zone, created_at) AS created_local,
  CAST(hour(timezone(zone, created_at)) AS INTEGER) AS local_hour,
  dayname(timezone(zone, created_at)) AS local_weekday
FROM z
