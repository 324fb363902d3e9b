-- Index rows whose id is no current offer's id (filled retailer).
SELECT offer_id, upserted_at FROM index_snapshot
WHERE offer_id NOT IN (
  SELECT sha256(offer || '-' || CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific'
                                     ELSE retailer END) FROM offers)
