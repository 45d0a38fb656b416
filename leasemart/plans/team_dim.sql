-- Names of teams that have members with a role.
SELECT DISTINCT team_name, team_display_name FROM ({{user_roles}})
