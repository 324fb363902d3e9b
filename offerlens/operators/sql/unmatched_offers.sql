-- Offer rows that never get categories.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq FROM offers),
s AS (SELECT * FROM f WHERE NOT coalesce(retailer = brand, false)),
sbj AS (SELECT s.offer, s.retailer, s.brand, l.brand_category, s.seq AS offer_seq,
               l.seq AS link_seq
        FROM s JOIN brand_category l ON l.brand IS NOT DISTINCT FROM s.brand),
cl AS (SELECT offer,
              list_sort(list_distinct(list(brand_category)
                                      FILTER (WHERE brand_category IS NOT NULL))) AS candidates,
              min(offer_seq) AS first_seq
       FROM sbj GROUP BY offer HAVING count(brand_category) > 0),
g AS (SELECT * FROM f WHERE retailer = brand),
rc AS (SELECT g.retailer FROM g JOIN brand_category l ON l.brand = g.retailer
       WHERE l.brand_category IS NOT NULL GROUP BY g.retailer)
SELECT offer, retailer, brand, seq, 'store' AS branch FROM g
WHERE retailer NOT IN (SELECT retailer FROM rc)
UNION ALL
SELECT offer, retailer, brand, seq, 'brand' AS branch FROM s
WHERE offer NOT IN (SELECT offer FROM cl)
