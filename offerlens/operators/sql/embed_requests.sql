-- Each resolved request embedded as the offers are.
WITH rr AS (
  SELECT query_id, asked_at,
         CASE WHEN query IS NULL OR query = '' THEN preset ELSE query END AS text,
         coalesce(k, 5)::INTEGER AS k
  FROM (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY logged_at) = 1)
  WHERE coalesce(k, 5) BETWEEN 1 AND 10),
rt AS (SELECT DISTINCT text AS txt FROM rr),
vec_tok AS (SELECT txt, unnest(regexp_extract_all(lower(txt), '[a-z0-9]+')) AS t FROM rt),
vec_b AS (SELECT txt, (('0x' || substr(md5(t), 1, 8))::BIGINT % 384) AS b, count(*)::DOUBLE AS c
           FROM vec_tok GROUP BY txt, b),
vec_n AS (SELECT txt, sqrt(sum(c * c)) AS norm, list(b) AS bs, list(c) AS cs FROM vec_b GROUP BY txt),
vec AS (SELECT x.txt,
              list_transform(range(384), lambda i: coalesce(n.cs[list_position(n.bs, i)] / n.norm, 0.0)::FLOAT)
              AS embedding
       FROM rt x LEFT JOIN vec_n n USING (txt))
SELECT rr.query_id, vec.embedding FROM rr JOIN vec ON vec.txt = rr.text
