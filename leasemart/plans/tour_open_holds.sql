-- Every hold that was open on a toured unit when the tour began.
WITH t AS (
  SELECT DISTINCT id AS task_id, party_id,
    try_cast(json_extract_string(metadata, '$.startDate') AS TIMESTAMPTZ) AS tour_start,
    unnest(list_distinct(CAST(json_extract_string(metadata, '$.inventories[*]') AS VARCHAR[]))) AS inventory_id
  FROM party_task WHERE name = 'APPOINTMENT'
)
SELECT t.task_id, t.inventory_id, h.id AS hold_id, t.tour_start, h.party_id AS hold_party_id, h.reason,
  h.party_id = t.party_id AS own_hold
FROM t JOIN unit_hold h ON h.inventory_id = t.inventory_id AND h.start_date <= t.tour_start
  AND (h.end_date > t.tour_start OR h.end_date IS NULL)
WHERE h.end_date IS NULL OR h.end_date > h.start_date
