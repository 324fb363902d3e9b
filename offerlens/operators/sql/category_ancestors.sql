-- Every category row's ancestors by parent names, fewest steps, with root flags.
WITH edges AS (SELECT category_id, product_category AS name, is_child_category_to AS parent
          FROM categories
          WHERE is_child_category_to IS NOT NULL AND is_child_category_to <> product_category),
walk AS (
  WITH RECURSIVE w(category_id, ancestor, depth, path) AS (
    SELECT category_id, parent, 1, [name, parent] FROM edges
    UNION ALL
    SELECT w.category_id, e.parent, w.depth + 1, list_append(w.path, e.parent)
    FROM w JOIN edges e ON e.name = w.ancestor
    WHERE NOT list_contains(w.path, e.parent))
  SELECT * FROM w),
anc AS (SELECT category_id, ancestor, min(depth)::INTEGER AS depth,
               ancestor NOT IN (SELECT name FROM edges) AS is_root
        FROM walk GROUP BY category_id, ancestor)
SELECT category_id, ancestor, depth, is_root FROM anc
