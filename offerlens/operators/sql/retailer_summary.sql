-- Per filled retailer: rows, distinct texts, store-wide rows, brands, over-long rows.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand FROM offers)
SELECT retailer, count(*) AS offer_rows, count(DISTINCT offer) AS distinct_offers,
       count(*) FILTER (WHERE retailer = brand) AS store_rows, count(DISTINCT brand) AS brands,
       count(*) FILTER (WHERE length(offer) > 1000 OR length(retailer) > 1000
                          OR coalesce(length(brand), 0) > 1000) AS long_rows
FROM f GROUP BY retailer
