-- Stored offer table: over-long rows left out, one row per id, last by seq.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq FROM offers),
k AS (SELECT sha256(offer || '-' || retailer) AS offer_id, offer, retailer, brand, seq
      FROM f
      WHERE length(offer) <= 1000 AND length(retailer) <= 1000
        AND coalesce(length(brand), 0) <= 1000)
SELECT offer_id, offer, retailer, brand, seq FROM k
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY seq DESC) = 1
