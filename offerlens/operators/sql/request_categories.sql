-- Sorted distinct union of the categories of each request's top-10 hits.
WITH p AS (SELECT query_id, embedding FROM request_vectors
           WHERE embedding IS NOT NULL AND len(embedding) = 384
             AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')),
c AS (SELECT offer_id, embedding, categories FROM index_snapshot
      WHERE embedding IS NOT NULL AND len(embedding) = 384
        AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')),
hits AS (SELECT query_id, rank::INTEGER AS rank, offer_id, score FROM (
         SELECT p.query_id, c.offer_id,
                round(list_dot_product(p.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) AS score,
                row_number() OVER (PARTITION BY p.query_id
                                   ORDER BY round(list_dot_product(p.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) DESC,
                                            c.offer_id) AS rank
         FROM p, c) WHERE rank <= 10),
rc AS (SELECT h.query_id,
              list_sort(list_distinct(flatten(list(coalesce(CASE WHEN c.categories IS NULL THEN NULL ELSE list_sort(list_distinct(list_transform(regexp_extract_all(c.categories, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]))) END, []::VARCHAR[]))))) AS categories
       FROM hits h JOIN c USING (offer_id) GROUP BY h.query_id)
SELECT * FROM rc
