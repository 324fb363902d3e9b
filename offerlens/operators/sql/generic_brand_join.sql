-- Store-wide offers paired with every link of their brand.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq FROM offers),
g AS (SELECT * FROM f WHERE retailer = brand)
SELECT g.offer, g.retailer, g.brand, l.brand_category, g.seq AS offer_seq, l.seq AS link_seq
FROM g JOIN brand_category l ON l.brand = g.brand
