-- Persons linked by an equal email or phone, directly or through others: all
-- that each one reaches, step by step.
WITH RECURSIVE m AS (
  SELECT DISTINCT person_id, nullif(lower(trim(email)), '') AS email,
    nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
  FROM party_member WHERE person_id IS NOT NULL
),
l AS (SELECT a.person_id AS a, b.person_id AS b FROM m a JOIN m b ON a.email = b.email
      UNION SELECT a.person_id, b.person_id FROM m a JOIN m b ON a.phone = b.phone),
r AS (SELECT DISTINCT person_id AS a, person_id AS b FROM m
      UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b)
SELECT a AS person_id, min(b) AS contact_id, count(*) AS group_size FROM r GROUP BY a
