-- One contact row per person and current party, or per person with no current party.
WITH cur AS (
  SELECT * FROM party_member WHERE end_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY person_id, party_id ORDER BY created_at DESC, id DESC) = 1
),
lastany AS (
  SELECT * FROM party_member
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY created_at DESC, id DESC) = 1
),
rows AS (
  SELECT person_id, party_id, full_name, email, phone FROM cur
  UNION ALL
  SELECT person_id, NULL, full_name, email, phone FROM lastany
  WHERE person_id NOT IN (SELECT person_id FROM cur)
),
c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
inb AS (
  SELECT pm.person_id, max(c.created_at) AS last_inbound
  FROM (SELECT DISTINCT person_id FROM party_member) pm JOIN c ON list_contains(c.persons, pm.person_id)
  WHERE c.direction = 'in' GROUP BY pm.person_id
),
n AS (SELECT r.*, trim(regexp_replace(r.full_name, ' +', ' ', 'g')) AS fn FROM rows r)
SELECT n.person_id, n.party_id, n.fn AS full_name,
  coalesce(split_part(n.fn, ' ', 1), '') AS first_name,
  coalesce(split_part(n.fn, ' ', 2), '') AS middle_name,
  coalesce(split_part(n.fn, ' ', 3), '') AS last_name, n.email, n.phone,
  coalesce(i.last_inbound, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS last_inbound
FROM n LEFT JOIN inb i ON i.person_id = n.person_id
