-- Lead score and qualified flag per newLease or renewal party.
WITH m AS ({{party_milestones}}),
s AS (
  SELECT party_id,
    coalesce(move_in_time = 'NEXT_4_WEEKS' AND cash_available = 'YES', false) AS hot,
    coalesce(close_reason_id = 'CANT_AFFORD', false) AS cant,
    date_diff('day', CAST(created_local AS DATE), CAST(first_tour_local AS DATE)) AS gap,
    first_tour_local IS NOT NULL AS toured,
    coalesce(cash_available = 'YES', false) AND move_in_time IS NOT NULL AND move_in_time <> 'I_DONT_KNOW' AS cash_known
  FROM m
)
SELECT party_id,
  CASE WHEN toured AND gap > 28 THEN CASE WHEN cant THEN 'Unqualified' ELSE 'bronze' END
       WHEN toured THEN CASE WHEN hot THEN 'gold' ELSE 'silver' END
       WHEN hot THEN 'silver'
       WHEN cant THEN 'Unqualified'
       WHEN cash_known THEN 'bronze'
       ELSE 'prospect' END AS lead_score,
  CASE WHEN toured AND gap > 28 THEN NOT cant
       WHEN toured THEN true
       WHEN hot THEN true
       WHEN cant THEN false
       ELSE cash_known END AS qualified
FROM s
