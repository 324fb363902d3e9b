-- Per brand: links, distinct categories, unknown categories, offer rows and store rows.
WITH names AS (SELECT DISTINCT product_category AS known FROM categories),
ls AS (SELECT brand, count(*) AS links, count(DISTINCT brand_category) AS categories,
              count(DISTINCT brand_category) FILTER (WHERE brand_category IS NOT NULL
                AND brand_category NOT IN (SELECT known FROM names)) AS unknown
       FROM brand_category WHERE brand IS NOT NULL GROUP BY brand),
os AS (SELECT brand, count(*) AS offer_rows, count(*) FILTER (WHERE CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END = brand) AS store_rows
       FROM offers WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand, coalesce(links, 0) AS links, coalesce(categories, 0) AS categories,
       coalesce(unknown, 0) AS unknown, coalesce(offer_rows, 0) AS offer_rows,
       coalesce(store_rows, 0) AS store_rows
FROM ls FULL OUTER JOIN os USING (brand)
