-- Store-wide offer rows with all of their store's categories.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq FROM offers),
g AS (SELECT * FROM f WHERE retailer = brand),
rc AS (SELECT g.retailer, list_sort(list_distinct(list(l.brand_category))) AS categories
       FROM g JOIN brand_category l ON l.brand = g.retailer
       WHERE l.brand_category IS NOT NULL GROUP BY g.retailer)
SELECT g.offer, rc.categories, g.seq FROM g JOIN rc USING (retailer)
