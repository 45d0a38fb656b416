-- Key statistics per raw table: rows, NULL ids, repeated ids, repeated whole rows, conflicting ids.
WITH s AS (
  SELECT 'property_site' AS table_name,
    (SELECT count(*) FROM property_site) AS n_rows,
    (SELECT count(*) FROM property_site WHERE id IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT id FROM property_site WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT count(*) FROM property_site) - (SELECT count(*) FROM (SELECT DISTINCT * FROM property_site)) AS repeated_rows,
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM property_site) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_keys
  UNION ALL SELECT 'leasing_party',
    (SELECT count(*) FROM leasing_party),
    (SELECT count(*) FROM leasing_party WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM leasing_party WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM leasing_party) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leasing_party)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM leasing_party) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'party_member',
    (SELECT count(*) FROM party_member),
    (SELECT count(*) FROM party_member WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM party_member WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM party_member) - (SELECT count(*) FROM (SELECT DISTINCT * FROM party_member)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM party_member) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'party_task',
    (SELECT count(*) FROM party_task),
    (SELECT count(*) FROM party_task WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM party_task WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM party_task) - (SELECT count(*) FROM (SELECT DISTINCT * FROM party_task)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM party_task) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'communication_log',
    (SELECT count(*) FROM communication_log),
    (SELECT count(*) FROM communication_log WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM communication_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM communication_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM communication_log)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM communication_log) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unit_inventory',
    (SELECT count(*) FROM unit_inventory),
    (SELECT count(*) FROM unit_inventory WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM unit_inventory WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM unit_inventory) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_inventory)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM unit_inventory) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unit_hold',
    (SELECT count(*) FROM unit_hold),
    (SELECT count(*) FROM unit_hold WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM unit_hold WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM unit_hold) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_hold)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM unit_hold) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'lease_quote',
    (SELECT count(*) FROM lease_quote),
    (SELECT count(*) FROM lease_quote WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM lease_quote WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM lease_quote) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lease_quote)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM lease_quote) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'quote_promotion',
    (SELECT count(*) FROM quote_promotion),
    (SELECT count(*) FROM quote_promotion WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM quote_promotion WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM quote_promotion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_promotion)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM quote_promotion) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'lease_contract',
    (SELECT count(*) FROM lease_contract),
    (SELECT count(*) FROM lease_contract WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM lease_contract WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM lease_contract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lease_contract)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM lease_contract) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'screening_request',
    (SELECT count(*) FROM screening_request),
    (SELECT count(*) FROM screening_request WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM screening_request WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM screening_request) - (SELECT count(*) FROM (SELECT DISTINCT * FROM screening_request)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM screening_request) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'screening_response',
    (SELECT count(*) FROM screening_response),
    (SELECT count(*) FROM screening_response WHERE id IS NULL),
    (SELECT count(*) FROM (SELECT id FROM screening_response WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
    (SELECT count(*) FROM screening_response) - (SELECT count(*) FROM (SELECT DISTINCT * FROM screening_response)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM screening_response) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
)
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(null_keys AS BIGINT) AS null_keys,
  CAST(duplicate_keys AS BIGINT) AS duplicate_keys, CAST(repeated_rows AS BIGINT) AS repeated_rows,
  CAST(conflicting_keys AS BIGINT) AS conflicting_keys
FROM s
