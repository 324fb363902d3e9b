-- Uncategorised offers with categories by brand key, else by the whole taxonomy.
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
       WHERE l.brand_category IS NOT NULL GROUP BY g.retailer),
um AS (SELECT *, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key FROM (SELECT offer, retailer, brand, seq, 'store' AS branch FROM g
WHERE retailer NOT IN (SELECT retailer FROM rc)
UNION ALL
SELECT offer, retailer, brand, seq, 'brand' AS branch FROM s
WHERE offer NOT IN (SELECT offer FROM cl))),
lk AS (SELECT DISTINCT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, brand_category AS label
       FROM brand_category WHERE brand IS NOT NULL AND brand_category IS NOT NULL),
linked AS (SELECT DISTINCT offer, label FROM um JOIN lk USING (brand_key) WHERE branch = 'brand'),
cand AS (SELECT offer, label, 'links' AS source FROM linked
         UNION ALL
         SELECT offer, label, 'taxonomy' FROM (SELECT DISTINCT offer FROM um WHERE branch = 'brand'),
                (SELECT DISTINCT product_category AS label FROM categories)
         WHERE offer NOT IN (SELECT offer FROM linked)),
w AS (SELECT *, 1 + 4 * len(list_intersect(regexp_extract_all(lower(offer), '[a-z0-9]+'),
                                           regexp_extract_all(lower(label), '[a-z0-9]+'))) AS w FROM cand),
sc AS (SELECT *, sum(w) OVER (PARTITION BY offer) AS total,
              row_number() OVER (PARTITION BY offer ORDER BY w DESC, label) AS place FROM w),
texts AS (SELECT offer, any_value(source) AS source, min(w) = max(w) AS flat,
                 list_sort(coalesce(list(label) FILTER (5 * w > total), list(label) FILTER (place = 1))) AS labels
          FROM sc GROUP BY offer),
stores AS (SELECT brand_key, list_sort(list(label)) AS labels FROM lk GROUP BY brand_key),
ids AS (SELECT offer, sha256(offer || '-' || retailer) AS offer_id FROM f
        QUALIFY row_number() OVER (PARTITION BY offer ORDER BY seq DESC) = 1)
SELECT um.seq, offer, ids.offer_id,
       CASE WHEN um.branch = 'store' THEN coalesce(stores.labels, [])
            WHEN texts.source = 'taxonomy' AND texts.flat THEN [] ELSE texts.labels END AS categories,
       CASE WHEN um.branch = 'store' THEN CASE WHEN stores.labels IS NULL THEN 'none' ELSE 'links' END
            WHEN texts.source = 'taxonomy' AND texts.flat THEN 'none' ELSE texts.source END AS source
FROM um JOIN ids USING (offer) LEFT JOIN texts USING (offer) LEFT JOIN stores USING (brand_key)
