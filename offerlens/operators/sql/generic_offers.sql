-- Store-wide offers: filled retailer equals brand exactly.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq FROM offers)
SELECT offer, retailer, brand, seq FROM f WHERE retailer = brand
