-- Per unit: on hold now, the earliest open hold, and the number of holds ever.
WITH o AS (
  SELECT * FROM unit_hold WHERE end_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY start_date, id) = 1
)
SELECT u.id AS inventory_id, o.id IS NOT NULL AS on_hold, o.id AS hold_id, o.party_id, o.reason,
  o.start_date AS hold_start,
  (SELECT count(*) FROM unit_hold h WHERE h.inventory_id = u.id) AS n_holds_ever
FROM unit_inventory u LEFT JOIN o ON o.inventory_id = u.id
