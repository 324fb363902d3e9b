-- Top-10 index rows per request vector among those with a category in one taxonomy branch.
WITH RECURSIVE branch(name) AS (
  SELECT 'Snack Aisle'
  UNION
  SELECT c.product_category FROM categories c JOIN branch b ON c.is_child_category_to = b.name),
p AS (SELECT query_id, embedding FROM request_vectors
      WHERE embedding IS NOT NULL AND len(embedding) = 384
        AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')),
c AS (SELECT offer_id, embedding,
             list_sort(list_intersect(list_distinct(list_transform(regexp_extract_all(categories, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2])),
                                      (SELECT list(name) FROM branch))) AS matched
      FROM index_snapshot
      WHERE embedding IS NOT NULL AND len(embedding) = 384
        AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and'))
SELECT query_id, rank::INTEGER AS rank, offer_id, score, matched FROM (
  SELECT query_id, offer_id, matched,
         round(list_dot_product(p.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) AS score,
         row_number() OVER (PARTITION BY query_id ORDER BY round(list_dot_product(p.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) DESC, offer_id) AS rank
  FROM p, c WHERE len(matched) > 0) WHERE rank <= 10
