-- Rows written and rejected (over-long values, repeated keys) per catalog table.
WITH ids AS (SELECT product_category, category_id FROM categories
             QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY seq DESC) = 1),
c AS (SELECT category_id AS k, seq, length(category_id) > 1000 OR length(product_category) > 1000
             OR coalesce(length(is_child_category_to), 0) > 1000 AS long FROM categories),
b AS (SELECT NULL AS k, b.seq, coalesce(length(b.brand), 0) > 1000 OR coalesce(length(b.brand_category), 0) > 1000
             OR coalesce(length(ids.category_id), 0) > 1000 AS long
      FROM brand_category b LEFT JOIN ids ON ids.product_category = b.brand_category),
o AS (SELECT sha256(offer || '-' || CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END) AS k, seq,
             length(offer) > 1000 OR length(CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END) > 1000 OR coalesce(length(brand), 0) > 1000 AS long
      FROM offers),
t AS (SELECT 'categories' AS table_name, * FROM c UNION ALL SELECT 'brand', * FROM b
      UNION ALL SELECT 'offer', * FROM o),
kept AS (SELECT table_name, count(*) AS n FROM (
           SELECT * FROM t WHERE NOT long AND k IS NULL
           UNION ALL
           SELECT * FROM (SELECT * FROM t WHERE NOT long AND k IS NOT NULL)
           QUALIFY seq = max(seq) OVER (PARTITION BY table_name, k)) GROUP BY table_name),
total AS (SELECT table_name, count(*) AS n FROM t GROUP BY table_name)
SELECT total.table_name, coalesce(kept.n, 0) AS rows_written, total.n - coalesce(kept.n, 0) AS rows_rejected
FROM total LEFT JOIN kept USING (table_name)
