-- Per distinct offer text: id of its last row, all its ids and its row count.
WITH k AS (SELECT offer, sha256(offer || '-' || CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END) AS offer_id, seq FROM offers),
last AS (SELECT offer, offer_id FROM k
         QUALIFY row_number() OVER (PARTITION BY offer ORDER BY seq DESC) = 1)
SELECT k.offer, last.offer_id, list_sort(list_distinct(list(k.offer_id))) AS ids,
       count(*) AS n_rows
FROM k JOIN last USING (offer)
GROUP BY k.offer, last.offer_id
