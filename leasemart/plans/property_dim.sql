-- Property dimension: properties with a known IANA zone, 'N/A' address defaults, offset at the run instant.
SELECT p.id AS property_id, p.name, p.display_name, p.legal_name, p.timezone,
  date_diff('second', CAST({{as_of}} AS TIMESTAMP), timezone(p.timezone, {{as_of}})) / 3600.0
    AS utc_offset_hours,
  coalesce(p.city, 'N/A') AS city, coalesce(p.state, 'N/A') AS state,
  coalesce(p.postal_code, 'N/A') AS postal_code,
  timezone(p.timezone, p.created_at) AS created_local,
  timezone(p.timezone, p.start_date) AS acquired_local,
  timezone(p.timezone, p.end_date) AS disposed_local,
  CASE WHEN p.inactive THEN 'Inactive' ELSE 'Active' END AS status
FROM property_site p
WHERE p.timezone IN (SELECT name FROM pg_timezone_names())
