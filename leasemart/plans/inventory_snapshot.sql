-- One row per inventory item for the run day, stamped with the tenant-local date.
SELECT f.inventory_id || '|' || strftime(CAST(timezone({{tenant_zone}}, {{as_of}}) AS DATE), '%Y-%m-%d') AS snapshot_key,
  CAST(timezone({{tenant_zone}}, {{as_of}}) AS DATE) AS report_date,
  f.inventory_id, f.property_id, f.state, f.state_class, f.currently_occupied, f.monthly_rent,
  f.hold_start, f.days_in_state,
  (SELECT min(q.lease_start_date) FROM lease_quote q
   WHERE q.inventory_id = f.inventory_id AND q.published_quote_data IS NOT NULL) AS earliest_quoted_start
FROM ({{inventory_facts}}) f
