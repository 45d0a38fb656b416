-- Names of users who have a role, whole and cut to eight characters.
SELECT DISTINCT full_name, left(full_name, 8) AS short_name FROM ({{user_roles}})
