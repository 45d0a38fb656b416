-- One row per tour and person with an email, open parties, tours from 3 days ago to 2 ahead.
WITH tf AS ({{tour_facts}}),
z AS (
  SELECT l.id, l.end_date, coalesce(ps.timezone, {{tenant_zone}}) AS zone FROM leasing_party l
  LEFT JOIN property_site ps ON ps.id = l.assigned_property_id
)
SELECT tf.task_id, pc.person_id, tf.party_id, pc.email, tf.tour_start_local, tf.result
FROM tf JOIN ({{person_contacts}}) pc ON pc.party_id = tf.party_id
JOIN z ON z.id = tf.party_id
WHERE pc.email IS NOT NULL AND trim(pc.email) <> '' AND z.end_date IS NULL
  AND CAST(tf.tour_start_local AS DATE) BETWEEN CAST(timezone(z.zone, {{as_of}}) AS DATE) - 3
                                            AND CAST(timezone(z.zone, {{as_of}}) AS DATE) + 2
