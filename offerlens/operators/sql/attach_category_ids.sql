-- Brand links with the id of the taxonomy row of exactly their name (largest seq wins).
WITH ids AS (SELECT product_category, category_id FROM categories
             QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY seq DESC) = 1)
SELECT b.brand, b.brand_category, ids.category_id, b.seq
FROM brand_category b LEFT JOIN ids ON b.brand_category = ids.product_category
