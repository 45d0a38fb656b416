-- One row per user, team, property and main role.
WITH m AS (SELECT id AS user_id, unnest(memberships) AS m FROM crm_user),
agents AS (SELECT DISTINCT user_id FROM m WHERE list_contains(m.main_roles, 'LA')),
tp AS (SELECT DISTINCT id AS team_id, unnest(property_ids) AS property_id FROM team),
r AS (SELECT DISTINCT user_id, m.id AS membership_id, unnest(m.main_roles) AS main_role FROM m)
SELECT u.id AS user_id, u.full_name, u.preferred_name, u.email,
  coalesce(u.display_email, '[Missing]') AS display_email,
  coalesce(u.display_phone, '[Missing]') AS display_phone,
  coalesce(u.business_title, '[Missing]') AS business_title,
  m.m.id AS membership_id, t.name AS team_name, t.display_name AS team_display_name,
  t.module AS team_module, t.time_zone AS team_zone, coalesce(m.m.inactive, true) AS is_inactive,
  r.main_role,
  CASE WHEN len(coalesce(m.m.functional_roles, [])) = 0 THEN 'None'
    ELSE array_to_string(m.m.functional_roles, ',') END AS functional_roles,
  p.id AS property_id, p.name AS property_name, p.legal_name AS property_legal_name,
  p.display_name AS property_display_name, p.timezone AS property_zone,
  p.external_id AS property_external_id,
  a.user_id IS NOT NULL AS is_leasing_agent,
  timezone({{tenant_zone}}, u.created_at) AS created_local
FROM crm_user u JOIN m ON m.user_id = u.id
JOIN r ON r.user_id = u.id AND r.membership_id = m.m.id
JOIN team t ON t.id = m.m.team_id
JOIN tp ON tp.team_id = t.id
JOIN property_site p ON p.id = tp.property_id
LEFT JOIN agents a ON a.user_id = u.id
