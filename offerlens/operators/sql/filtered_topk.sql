-- Top-10 among index rows in the wanted categories, filtered before ranking.
WITH p AS (SELECT query_id, embedding FROM request_vectors
           WHERE embedding IS NOT NULL AND len(embedding) = 384
             AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')),
c AS (SELECT offer_id, embedding, categories FROM index_snapshot
      WHERE embedding IS NOT NULL AND len(embedding) = 384
        AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')),
c2 AS (SELECT * FROM c WHERE categories IS NOT NULL AND list_has_any(list_sort(list_distinct(list_transform(regexp_extract_all(categories, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]))), ['Craft Beer', 'Spiked Seltzer', 'Whiskey']))
SELECT query_id, rank::INTEGER AS rank, offer_id, score FROM (
  SELECT p.query_id, c2.offer_id,
         round(list_dot_product(p.embedding::DOUBLE[], c2.embedding::DOUBLE[]), 6) AS score,
         row_number() OVER (PARTITION BY p.query_id ORDER BY round(list_dot_product(p.embedding::DOUBLE[], c2.embedding::DOUBLE[]), 6) DESC, c2.offer_id) AS rank
  FROM p, c2) WHERE rank <= 10
