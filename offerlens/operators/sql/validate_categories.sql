-- Taxonomy rows with structural problems, one row per problem.
WITH names AS (SELECT DISTINCT product_category AS parent_row FROM categories),
bn AS (SELECT product_category, count(*) AS name_rows FROM categories GROUP BY ALL),
bi AS (SELECT category_id, count(*) AS id_rows FROM categories GROUP BY ALL),
x AS (SELECT c.*, names.parent_row, bn.name_rows, bi.id_rows FROM categories c
      LEFT JOIN names ON c.is_child_category_to = names.parent_row
      LEFT JOIN bn USING (product_category) LEFT JOIN bi USING (category_id))
SELECT seq, category_id, 'self_parent' AS problem FROM x WHERE is_child_category_to = product_category
UNION ALL SELECT seq, category_id, 'null_parent' FROM x WHERE is_child_category_to IS NULL
UNION ALL SELECT seq, category_id, 'orphan_parent' FROM x
  WHERE is_child_category_to IS NOT NULL AND parent_row IS NULL
UNION ALL SELECT seq, category_id, 'repeated_name' FROM x WHERE name_rows > 1
UNION ALL SELECT seq, category_id, 'untrimmed' FROM x
  WHERE regexp_matches(product_category, '^\s|\s$') OR regexp_matches(is_child_category_to, '^\s|\s$')
UNION ALL SELECT seq, category_id, 'duplicate_id' FROM x WHERE id_rows > 1
UNION ALL SELECT seq, category_id, 'too_long' FROM x
  WHERE length(category_id) > 1000 OR length(product_category) > 1000
     OR coalesce(length(is_child_category_to), 0) > 1000
