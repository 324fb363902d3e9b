-- Distinct offer texts embedded with the lexical default: md5 token buckets, L2-normalised.
WITH ot AS (SELECT DISTINCT offer AS txt FROM offers),
vec_tok AS (SELECT txt, unnest(regexp_extract_all(lower(txt), '[a-z0-9]+')) AS t FROM ot),
vec_b AS (SELECT txt, (('0x' || substr(md5(t), 1, 8))::BIGINT % 384) AS b, count(*)::DOUBLE AS c
           FROM vec_tok GROUP BY txt, b),
vec_n AS (SELECT txt, sqrt(sum(c * c)) AS norm, list(b) AS bs, list(c) AS cs FROM vec_b GROUP BY txt),
vec AS (SELECT x.txt,
              list_transform(range(384), lambda i: coalesce(n.cs[list_position(n.bs, i)] / n.norm, 0.0)::FLOAT)
              AS embedding
       FROM ot x LEFT JOIN vec_n n USING (txt))
SELECT txt AS offer, embedding FROM vec
