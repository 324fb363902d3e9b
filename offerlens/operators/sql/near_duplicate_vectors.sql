-- Pairs of valid non-zero index vectors with cosine similarity of at least 0.999.
WITH p AS (SELECT query_id, embedding FROM request_vectors
           WHERE embedding IS NOT NULL AND len(embedding) = 384
             AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')),
c AS (SELECT offer_id, embedding, categories FROM index_snapshot
      WHERE embedding IS NOT NULL AND len(embedding) = 384
        AND list_aggregate(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')),
nz AS (SELECT * FROM c WHERE list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0)
SELECT a.offer_id AS offer_id_a, b.offer_id AS offer_id_b,
       round(list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]), 6) AS similarity
FROM nz a JOIN nz b ON a.offer_id < b.offer_id
WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.999
