-- Minute, hour and day boundaries crossed from creation to completion, per completed task.
SELECT DISTINCT id AS task_id, date_diff('minute', created_at, completion_date) AS minutes,
  date_diff('hour', created_at, completion_date) AS hours,
  date_diff('day', created_at, completion_date) AS days
FROM party_task WHERE completion_date IS NOT NULL
