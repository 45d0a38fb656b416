-- Programs given to teams: team, property and direction of the messages.
SELECT DISTINCT p.p.id AS program_id, t_name AS team_name, t_display AS team_display_name,
  s.id AS property_id, s.name AS property_name, p.p.comm_direction AS direction
FROM (SELECT name AS t_name, display_name AS t_display, unnest(programs) AS p FROM team) p
JOIN property_site s ON s.id = p.p.property_id
