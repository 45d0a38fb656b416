-- Requests with no strictly earlier request for the same quote, plus those without a quote.
SELECT r.id AS request_id, r.quote_id, r.party_id, r.created_at
FROM screening_request r
WHERE r.quote_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM screening_request o WHERE o.quote_id = r.quote_id AND o.created_at < r.created_at)
