-- For each offer, the ten offers opened in most of the same sessions.
WITH f AS (SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq FROM offers),
stored AS (
  SELECT sha256(offer || '-' || retailer) AS offer_id, offer FROM f
  WHERE length(offer) <= 1000 AND length(retailer) <= 1000 AND coalesce(length(brand), 0) <= 1000
  QUALIFY row_number() OVER (PARTITION BY sha256(offer || '-' || retailer) ORDER BY seq DESC) = 1),
held AS (
  SELECT DISTINCT r.session_id, c.offer_id FROM opened_offers c JOIN requests r USING (query_id)
  WHERE r.session_id IS NOT NULL AND c.offer_id IN (SELECT offer_id FROM stored)),
own AS (SELECT offer_id, count(*) AS n FROM held GROUP BY offer_id),
pairs AS (
  SELECT a.offer_id, b.offer_id AS related_id, count(*) AS sessions
  FROM held a JOIN held b ON a.session_id = b.session_id AND a.offer_id <> b.offer_id GROUP BY ALL),
scored AS (
  SELECT p.*, p.sessions / (x.n + y.n - p.sessions) AS score
  FROM pairs p JOIN own x ON x.offer_id = p.offer_id JOIN own y ON y.offer_id = p.related_id)
SELECT s.offer_id, CAST(row_number() OVER w AS INT) AS rank, s.related_id, t.offer, s.sessions, s.score
FROM scored s JOIN stored t ON t.offer_id = s.related_id
WINDOW w AS (PARTITION BY s.offer_id ORDER BY s.sessions DESC, s.score DESC, s.related_id)
QUALIFY row_number() OVER w <= 10
