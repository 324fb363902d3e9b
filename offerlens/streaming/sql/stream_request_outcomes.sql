-- Each answerable request with the offers opened within 24 hours after it.
WITH r AS (SELECT DISTINCT query_id, asked_at FROM requests WHERE coalesce(k, 5) BETWEEN 1 AND 10),
c AS (SELECT DISTINCT click_id, query_id, offer_id, clicked_at FROM opened_offers)
SELECT r.query_id, r.asked_at, count(DISTINCT click_id) AS clicks, count(DISTINCT offer_id) AS offers,
       min(clicked_at) AS first_click_at
FROM r LEFT JOIN c ON c.query_id = r.query_id AND clicked_at BETWEEN asked_at AND asked_at + INTERVAL 24 HOUR
GROUP BY ALL
