-- First problem of each unfit index vector.
SELECT offer_id, problem, width FROM (
  SELECT offer_id, len(embedding)::INTEGER AS width,
         CASE WHEN embedding IS NULL THEN 'null'
              WHEN len(embedding) <> 384 THEN 'wrong_width'
              WHEN list_aggregate(list_transform(embedding, lambda x: x IS NULL OR NOT isfinite(x)), 'bool_or') THEN 'non_finite'
              WHEN list_aggregate(list_transform(embedding, lambda x: x = 0), 'bool_and') THEN 'zero'
              WHEN abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) - 1) > 0.01 THEN 'not_unit'
         END AS problem
  FROM index_snapshot) WHERE problem IS NOT NULL
