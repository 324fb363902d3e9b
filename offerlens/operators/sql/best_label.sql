-- Best label per text; ties go to the smallest label.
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
w AS (SELECT offer, label,
             1 + 4 * len(list_intersect(regexp_extract_all(lower(offer), '[a-z0-9]+'),
                                        regexp_extract_all(lower(label), '[a-z0-9]+'))) AS w
      FROM (SELECT offer, unnest(candidates) AS label FROM cl)),
sc AS (SELECT offer, label, w, sum(w) OVER (PARTITION BY offer) AS total,
              w::DOUBLE / sum(w) OVER (PARTITION BY offer) AS score FROM w)
SELECT offer, label, score FROM sc
QUALIFY row_number() OVER (PARTITION BY offer ORDER BY w DESC, label) = 1
