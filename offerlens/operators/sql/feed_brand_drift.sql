-- Per brand key and UTC day of arrival: feed offers, and those not written as most links write the brand.
WITH l AS (SELECT brand, count(*) AS n, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key
           FROM brand_category WHERE brand IS NOT NULL GROUP BY brand),
f AS (SELECT brand_key, brand AS link_form FROM l
      QUALIFY row_number() OVER (PARTITION BY brand_key ORDER BY n DESC, brand) = 1),
e AS (SELECT DISTINCT event_id, brand, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day,
             lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key
      FROM offer_feed WHERE offer <> '' AND brand IS NOT NULL)
SELECT brand_key, day, link_form, count(*) AS offers, count_if(brand <> link_form)::BIGINT AS drifted
FROM e JOIN f USING (brand_key) GROUP BY ALL
