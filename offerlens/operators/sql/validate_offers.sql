-- Offer rows breaking the offer table rules, one row per problem.
WITH k AS (SELECT seq, offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand FROM offers),
ki AS (SELECT *, sha256(offer || '-' || retailer) AS offer_id FROM k),
st AS (SELECT offer_id, count(*) AS n, count(DISTINCT (offer, retailer)) AS pairs FROM ki GROUP BY offer_id),
x AS (SELECT ki.*, st.n, st.pairs FROM ki JOIN st USING (offer_id))
SELECT seq, offer_id, 'too_long' AS problem FROM x
WHERE length(offer) > 1000 OR length(retailer) > 1000 OR coalesce(length(brand), 0) > 1000
UNION ALL SELECT seq, offer_id, 'duplicate_id' FROM x WHERE n > 1
UNION ALL SELECT seq, offer_id, 'id_collision' FROM x WHERE pairs > 1
UNION ALL SELECT seq, offer_id, 'null_brand' FROM x WHERE brand IS NULL
