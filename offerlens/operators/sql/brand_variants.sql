-- Brand keys (trimmed, lower-cased) written in several ways, one row per written form.
WITH l AS (SELECT brand, count(*) AS link_rows FROM brand_category WHERE brand IS NOT NULL GROUP BY ALL),
o AS (SELECT brand, count(*) AS offer_rows FROM offers WHERE brand IS NOT NULL GROUP BY ALL),
f AS (SELECT brand, coalesce(l.link_rows, 0) AS link_rows, coalesce(o.offer_rows, 0) AS offer_rows,
             lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key
      FROM l FULL OUTER JOIN o USING (brand))
SELECT brand_key, brand, link_rows, offer_rows FROM f
WHERE brand_key IN (SELECT brand_key FROM f GROUP BY brand_key HAVING count(*) > 1)
