-- One row per tour of a newLease or renewal party.
WITH t AS (SELECT DISTINCT * FROM party_task WHERE name = 'APPOINTMENT'),
p AS (
  SELECT l.id, coalesce(ps.timezone, {{tenant_zone}}) AS zone FROM leasing_party l
  LEFT JOIN property_site ps ON ps.id = l.assigned_property_id
  WHERE l.workflow_name IN ('newLease', 'renewal')
)
SELECT t.id AS task_id, t.party_id, t.state,
  timezone(p.zone, try_cast(json_extract_string(t.metadata, '$.startDate') AS TIMESTAMPTZ)) AS tour_start_local,
  coalesce(json_extract_string(t.metadata, '$.appointmentResult'), 'Scheduled') AS result,
  coalesce(json_extract_string(t.metadata, '$.tourType'), '[No Tour Type Selected]') AS tour_type,
  coalesce(array_to_string(list_sort(list_distinct(CAST(json_extract_string(t.metadata, '$.inventories[*]') AS VARCHAR[]))), ', '), '') AS units,
  coalesce(CAST(json_extract(t.metadata, '$.rescheduled') AS BOOLEAN), false) AS is_rescheduled,
  coalesce(contains(t.metadata, 'SELF_SERVICE'), false) AS is_self_service,
  coalesce(contains(lower(json_extract_string(t.metadata, '$.note')), 'virtual'), false)
    OR coalesce(contains(lower(json_extract_string(t.metadata, '$.closingNote')), 'virtual'), false)
    OR coalesce(json_extract_string(t.metadata, '$.tourType') = 'virtualTour', false) AS is_virtual
FROM t JOIN p ON p.id = t.party_id
