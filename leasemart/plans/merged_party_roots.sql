-- Per party, the end of its merge chain, following one pointer per step.
WITH RECURSIVE walk(party_id, cur, nxt, hops) AS (
  SELECT id, id, merged_with, 0 FROM leasing_party
  UNION ALL
  SELECT w.party_id, w.nxt, p.merged_with, w.hops + 1
  FROM walk w LEFT JOIN leasing_party p ON p.id = w.nxt
  WHERE w.nxt IS NOT NULL
)
SELECT party_id, cur AS root_party_id, CAST(hops AS INTEGER) AS hops
FROM walk WHERE nxt IS NULL
