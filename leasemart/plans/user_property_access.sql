-- Pairs of principal and property name that row-level security allows.
WITH m AS (SELECT email, unnest(memberships) AS m FROM crm_user),
tp AS (SELECT id AS team_id, unnest(property_ids) AS property_id FROM team)
SELECT m.email AS principal, p.name AS property
FROM m JOIN tp ON tp.team_id = m.m.team_id JOIN property_site p ON p.id = tp.property_id
WHERE NOT m.m.inactive AND m.email <> {{admin_email}}
UNION
SELECT name, name FROM property_site
