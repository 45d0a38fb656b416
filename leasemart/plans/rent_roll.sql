-- Per unit: the lease in force on the run day, its rent and the gap to the asking rent.
WITH l AS (
  SELECT c.id AS lease_id, c.party_id, q.inventory_id, c.sign_date,
    try_cast(left(c.baseline_data->>'$.publishedLease.leaseStartDate', 10) AS DATE) AS lease_start,
    coalesce(try_cast(left(c.baseline_data->>'$.publishedLease.leaseEndDate', 10) AS DATE), a.expected_end) AS lease_end,
    CAST(c.baseline_data->>'$.publishedLease.unitRent' AS DECIMAL(12,2)) AS contract_rent
  FROM lease_contract c JOIN lease_quote q ON q.id = c.quote_id
  JOIN ({{lease_audit}}) a ON a.lease_id = c.id WHERE c.status = 'executed'
),
f AS (
  SELECT *, count(*) OVER (PARTITION BY inventory_id) AS n,
    row_number() OVER (PARTITION BY inventory_id ORDER BY sign_date DESC NULLS LAST, lease_id DESC) AS place
  FROM l WHERE lease_start <= CAST(timezone('UTC', {{as_of}}) AS DATE)
    AND (lease_end IS NULL OR lease_end >= CAST(timezone('UTC', {{as_of}}) AS DATE))
)
SELECT u.id AS inventory_id, u.property_id, coalesce(f.n, 0) AS leases_in_force, f.lease_id, f.party_id,
  f.lease_start, f.lease_end, f.contract_rent, i.monthly_rent AS asking_rent, i.monthly_rent - f.contract_rent AS rent_gap
FROM unit_inventory u JOIN ({{inventory_facts}}) i ON i.inventory_id = u.id
LEFT JOIN f ON f.inventory_id = u.id AND f.place = 1
WHERE u.type = 'unit'
