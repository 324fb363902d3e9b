-- Brand links that cannot be used as they stand, one row per problem.
WITH names AS (SELECT DISTINCT product_category AS known FROM categories),
first AS (SELECT brand, brand_category, min(seq) AS first_seq FROM brand_category
          WHERE brand IS NOT NULL AND brand_category IS NOT NULL GROUP BY ALL),
x AS (SELECT b.*, names.known, first.first_seq FROM brand_category b
      LEFT JOIN names ON b.brand_category = names.known
      LEFT JOIN first ON first.brand = b.brand AND first.brand_category = b.brand_category)
SELECT seq, brand, brand_category, 'null_brand' AS problem FROM x WHERE brand IS NULL
UNION ALL SELECT seq, brand, brand_category, 'null_category' FROM x WHERE brand_category IS NULL
UNION ALL SELECT seq, brand, brand_category, 'unknown_category' FROM x
  WHERE brand_category IS NOT NULL AND known IS NULL
UNION ALL SELECT seq, brand, brand_category, 'repeated_link' FROM x WHERE seq > first_seq
UNION ALL SELECT seq, brand, brand_category, 'untrimmed' FROM x
  WHERE regexp_matches(brand, '^\s|\s$') OR regexp_matches(brand_category, '^\s|\s$')
UNION ALL SELECT seq, brand, brand_category, 'too_long' FROM x
  WHERE coalesce(length(brand), 0) > 1000 OR coalesce(length(brand_category), 0) > 1000
