-- Per inventory item: state class, occupancy flags, rent with amenities,
-- earliest open hold, child count, and day counts at the run day, local zone.
WITH inv AS (
  SELECT u.*, coalesce(p.timezone, {{tenant_zone}}) AS zone,
    CASE WHEN u.state IN ('admin', 'down', 'excluded', 'model') THEN 'DOM'
         WHEN u.state = 'occupied' THEN 'Occupied'
         WHEN u.state = 'occupiedNotice' THEN 'Notice'
         WHEN u.state IN ('occupiedNoticeReserved', 'vacantMakeReadyReserved', 'vacantReadyReserved') THEN 'Reserved'
         WHEN u.state IN ('vacantReady', 'vacantMakeReady') THEN 'Vacant'
         ELSE 'ERROR' END AS state_class
  FROM unit_inventory u LEFT JOIN property_site p ON p.id = u.property_id
), h AS (
  SELECT i.id, (SELECT min(start_date) FROM unit_hold x WHERE x.inventory_id = i.id AND x.end_date IS NULL) AS hold_start
  FROM unit_inventory i
)
SELECT inv.id AS inventory_id, inv.property_id, inv.state, inv.state_class,
  CASE WHEN inv.state_class <> 'ERROR' THEN inv.state IN ('occupied', 'occupiedNotice', 'occupiedNoticeReserved') END AS currently_occupied,
  CASE WHEN inv.state_class <> 'ERROR' THEN inv.state_class IN ('Occupied', 'Reserved') END AS occupied_or_reserved,
  CAST(CASE WHEN inv.amenity_price >= 0 THEN inv.base_price_monthly + inv.amenity_price END AS DECIMAL(12,2)) AS monthly_rent,
  h.hold_start,
  (SELECT count(*) FROM unit_inventory c WHERE c.parent_inventory = inv.id) AS n_children,
  CAST(date_diff('day', CAST(timezone(inv.zone, inv.state_start_date) AS DATE), CAST(timezone(inv.zone, {{as_of}}) AS DATE)) AS INTEGER) AS days_in_state,
  CAST(date_diff('day', CAST(timezone(inv.zone, h.hold_start) AS DATE), CAST(timezone(inv.zone, {{as_of}}) AS DATE)) AS INTEGER) AS days_on_hold
FROM inv JOIN h ON h.id = inv.id
