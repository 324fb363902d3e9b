-- Brand links with an unknown category name, and the taxonomy name sharing most trigrams with it.
WITH names AS (SELECT DISTINCT product_category AS name FROM categories WHERE product_category IS NOT NULL
               UNION SELECT brand_category FROM brand_category WHERE brand_category IS NOT NULL),
grams AS (SELECT name, list_distinct(flatten(list_transform(regexp_extract_all(lower(name), '[a-z0-9]+'),
                 lambda t: list_transform(range(1, length(t) + 2), lambda i: substring('  ' || t || ' ', i, 3))))) AS g
          FROM names),
known AS (SELECT product_category AS name, arg_max(category_id, seq) AS category_id
          FROM categories WHERE product_category IS NOT NULL GROUP BY ALL),
links AS (SELECT * FROM brand_category
          WHERE brand_category IS NOT NULL AND brand_category NOT IN (SELECT name FROM known)),
pairs AS (SELECT a.name AS link, b.name AS suggestion, category_id,
                 len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g))) AS similarity
          FROM grams a, grams b JOIN known k ON k.name = b.name
          WHERE a.name IN (SELECT brand_category FROM links) AND len(list_intersect(a.g, b.g)) > 0
          QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY similarity DESC, b.name) = 1)
SELECT seq, brand, brand_category, suggestion, category_id, coalesce(similarity, 0.0) AS similarity
FROM links LEFT JOIN pairs ON link = brand_category
