-- One vector per processed offer id: its last row (branch, seq) text embedded, with categories.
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
              w::DOUBLE / sum(w) OVER (PARTITION BY offer) AS score FROM w),
ls AS (SELECT offer,
              list_sort(list(label) FILTER (WHERE 5 * w > total)) AS conf
       FROM sc GROUP BY offer),
best AS (SELECT offer, label FROM sc
         QUALIFY row_number() OVER (PARTITION BY offer ORDER BY w DESC, label) = 1),
sets AS (SELECT ls.offer,
                CASE WHEN len(coalesce(ls.conf, [])) = 0 THEN [best.label] ELSE ls.conf END AS labels,
                len(coalesce(ls.conf, [])) = 0 AS fallback
         FROM ls JOIN best USING (offer)),
g AS (SELECT * FROM f WHERE retailer = brand),
rc AS (SELECT g.retailer, list_sort(list_distinct(list(l.brand_category))) AS categories
       FROM g JOIN brand_category l ON l.brand = g.retailer
       WHERE l.brand_category IS NOT NULL GROUP BY g.retailer),
ids AS (SELECT offer, sha256(offer || '-' || retailer) AS offer_id FROM f
        QUALIFY row_number() OVER (PARTITION BY offer ORDER BY seq DESC) = 1),
processed AS (
  SELECT sets.offer, sets.labels AS categories, ids.offer_id, 0 AS branch, cl.first_seq AS seq
  FROM sets JOIN cl USING (offer) JOIN ids USING (offer)
  UNION ALL
  SELECT g.offer, rc.categories, ids.offer_id, 1 AS branch, g.seq
  FROM g JOIN rc USING (retailer) JOIN ids USING (offer))
,
ir AS (SELECT offer_id, offer, categories FROM processed
       QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY branch DESC, seq DESC) = 1),
bt AS (SELECT DISTINCT offer AS txt FROM ir),
vec_tok AS (SELECT txt, unnest(regexp_extract_all(lower(txt), '[a-z0-9]+')) AS t FROM bt),
vec_b AS (SELECT txt, (('0x' || substr(md5(t), 1, 8))::BIGINT % 384) AS b, count(*)::DOUBLE AS c
           FROM vec_tok GROUP BY txt, b),
vec_n AS (SELECT txt, sqrt(sum(c * c)) AS norm, list(b) AS bs, list(c) AS cs FROM vec_b GROUP BY txt),
vec AS (SELECT x.txt,
              list_transform(range(384), lambda i: coalesce(n.cs[list_position(n.bs, i)] / n.norm, 0.0)::FLOAT)
              AS embedding
       FROM bt x LEFT JOIN vec_n n USING (txt))
SELECT ir.offer_id, vec.embedding, ir.categories FROM ir JOIN vec ON vec.txt = ir.offer
