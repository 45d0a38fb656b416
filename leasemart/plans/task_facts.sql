-- One row per task of a newLease or renewal party: assignees, overdue flag, days open.
WITH t AS (SELECT DISTINCT * FROM party_task),
p AS (
  SELECT l.id, coalesce(ps.timezone, {{tenant_zone}}) AS zone FROM leasing_party l
  LEFT JOIN property_site ps ON ps.id = l.assigned_property_id
  WHERE l.workflow_name IN ('newLease', 'renewal')
),
d AS (
  SELECT t.*, p.zone,
    CASE t.state WHEN 'Completed' THEN CAST(timezone(p.zone, t.completion_date) AS DATE)
                 WHEN 'Canceled' THEN CAST(timezone(p.zone, t.updated_at) AS DATE)
                 WHEN 'Active' THEN CAST(timezone(p.zone, {{as_of}}) AS DATE) END AS end_day
  FROM t JOIN p ON p.id = t.party_id
)
SELECT id AS task_id, party_id, name, state,
  array_to_string(list_sort(list_distinct(user_ids)), ', ') AS assignees,
  CASE WHEN due_date IS NOT NULL THEN end_day > CAST(timezone(zone, due_date) AS DATE) END AS is_overdue,
  CAST(CASE WHEN state IN ('Active', 'Canceled', 'Completed')
    THEN date_diff('day', CAST(timezone(zone, created_at) AS DATE), end_day) + 1 ELSE -1 END AS INTEGER) AS days_open
FROM d
