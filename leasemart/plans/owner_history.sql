-- Ownership spans per party: an assignment lasts until the party's next one, and
-- the first counts from the party's creation on.
SELECT o.id AS assignment_id, o.party_id, o.user_id AS owner_id, o.team_id AS owner_team_id,
  CASE WHEN row_number() OVER w = 1 THEN least(o.started_at, p.created_at) ELSE o.started_at END AS valid_from,
  lead(o.started_at) OVER w AS valid_to
FROM party_owner_log o LEFT JOIN leasing_party p ON p.id = o.party_id
WINDOW w AS (PARTITION BY o.party_id ORDER BY o.started_at, o.id)
