-- One answerable request per id: typed text else preset, k defaulting to 5, k in 1..10.
WITH rr AS (
  SELECT query_id, asked_at,
         CASE WHEN query IS NULL OR query = '' THEN preset ELSE query END AS text,
         coalesce(k, 5)::INTEGER AS k
  FROM (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY logged_at) = 1)
  WHERE coalesce(k, 5) BETWEEN 1 AND 10)
SELECT query_id, asked_at, text, k FROM rr
