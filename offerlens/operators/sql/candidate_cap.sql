-- First 500 rows of the brand-specific join in source order.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq FROM offers),
s AS (SELECT * FROM f WHERE NOT coalesce(retailer = brand, false)),
sbj AS (SELECT s.offer, s.retailer, s.brand, l.brand_category, s.seq AS offer_seq,
               l.seq AS link_seq
        FROM s JOIN brand_category l ON l.brand IS NOT DISTINCT FROM s.brand)
SELECT * FROM sbj ORDER BY offer_seq, link_seq LIMIT 500
