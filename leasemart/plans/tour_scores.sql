-- Score of every tour by how soon after the first agent contact it was booked and takes place.
WITH l AS (
  SELECT id, type, direction, created_at, message, unnest(parties) AS party_id FROM communication_log
),
f AS (SELECT party_id, type FROM l
      QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY created_at, id) = 1),
a AS (SELECT party_id, min(created_at) AS contact FROM l
      WHERE type = 'ContactEvent' OR (direction = 'out' AND type IN ('Call', 'Email', 'Sms', 'Web'))
        OR (type = 'Call' AND message->>'$.isMissed' = 'false' AND message->>'$.isVoiceMail' = 'false')
      GROUP BY 1),
k AS (SELECT * FROM party_task QUALIFY row_number() OVER (PARTITION BY id) = 1),
d AS (
  SELECT k.id AS task_id, k.party_id, f.type, p.end_date, p.metadata->>'$.closeReasonId' AS reason,
    CAST(timezone(coalesce(s.timezone, {{tenant_zone}}), a.contact) AS DATE) AS contact,
    CAST(timezone(coalesce(s.timezone, {{tenant_zone}}), k.created_at) AS DATE) AS booked,
    CAST(timezone(coalesce(s.timezone, {{tenant_zone}}),
                  TRY_CAST(k.metadata->>'$.startDate' AS TIMESTAMPTZ)) AS DATE) AS tour
  FROM k JOIN leasing_party p ON p.id = k.party_id AND p.workflow_name IN ('newLease', 'renewal')
  LEFT JOIN property_site s ON s.id = p.assigned_property_id
  LEFT JOIN f ON f.party_id = k.party_id LEFT JOIN a ON a.party_id = k.party_id
  WHERE k.name = 'APPOINTMENT'
)
SELECT task_id, party_id,
  CASE WHEN type = 'ContactEvent' THEN 'gold'
       WHEN booked - contact <= 2 AND tour - contact < 14 THEN 'gold'
       WHEN booked - contact <= 2 THEN 'silver'
       WHEN end_date IS NOT NULL AND reason = 'CANT_AFFORD' THEN 'Unqualified'
       WHEN contact IS NOT NULL THEN 'bronze' ELSE 'prospect' END AS tour_score
FROM d
