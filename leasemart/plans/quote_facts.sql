-- One row per quote: offered terms, lowest rent, open hold, promoted term, lease status.
WITH t AS (
  SELECT q.id AS quote_id, CAST(e.value->>'termLength' AS INTEGER) AS term_length,
    CAST(coalesce(CAST(e.value->>'overwrittenBaseRent' AS DOUBLE),
                  CAST(e.value->>'originalBaseRent' AS DOUBLE)) AS DECIMAL(12,2)) AS rent,
    CAST(e.key AS INTEGER) AS pos
  FROM lease_quote q, json_each(q.published_quote_data, '$.leaseTerms') e
  WHERE q.published_quote_data IS NOT NULL
),
promo AS (
  SELECT quote_id, term_length FROM quote_promotion WHERE promotion_status <> 'canceled'
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY created_at DESC, id DESC) = 1
),
ls AS (
  SELECT quote_id, status FROM lease_contract
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT q.id AS quote_id, q.party_id, q.inventory_id,
  CAST((SELECT count(*) FROM t WHERE t.quote_id = q.id) AS INTEGER) AS n_terms,
  (SELECT min(rent) FROM t WHERE t.quote_id = q.id) AS min_rent,
  (SELECT min(h.start_date) FROM unit_hold h WHERE h.party_id = q.party_id
     AND h.inventory_id = q.inventory_id AND h.end_date IS NULL) AS hold_start,
  promo.term_length AS promoted_term,
  (SELECT t.rent FROM t WHERE t.quote_id = q.id AND t.term_length = promo.term_length
   ORDER BY t.pos LIMIT 1) AS promoted_rent,
  ls.status AS lease_status
FROM lease_quote q LEFT JOIN promo ON promo.quote_id = q.id LEFT JOIN ls ON ls.quote_id = q.id
