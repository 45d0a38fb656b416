-- One row per published quote, offered term and latest promotion of that term.
WITH t AS (
  SELECT q.id AS quote_id, q.party_id, q.inventory_id,
    CAST(e.value->>'termLength' AS INTEGER) AS term_length,
    CAST(CAST(e.value->>'originalBaseRent' AS DOUBLE) AS DECIMAL(12,2)) AS original_rent,
    CAST(CAST(e.value->>'overwrittenBaseRent' AS DOUBLE) AS DECIMAL(12,2)) AS overwritten_rent
  FROM lease_quote q, json_each(q.published_quote_data, '$.leaseTerms') e
  WHERE q.published_quote_data IS NOT NULL
),
pr AS (
  SELECT * FROM quote_promotion p
  WHERE p.created_at = (SELECT max(p2.created_at) FROM quote_promotion p2
                        WHERE p2.quote_id = p.quote_id AND p2.term_length = p.term_length)
),
ls AS (
  SELECT quote_id, status FROM lease_contract
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT t.quote_id, t.party_id, t.inventory_id, t.term_length, t.original_rent, t.overwritten_rent,
  pr.id AS promotion_id, pr.promotion_status,
  pr.id IS NOT NULL AND pr.promotion_status <> 'canceled' AS is_promoted,
  ls.status AS lease_status
FROM t LEFT JOIN pr ON pr.quote_id = t.quote_id AND pr.term_length = t.term_length
LEFT JOIN ls ON ls.quote_id = t.quote_id
