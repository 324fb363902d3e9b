-- Feed offers whose id no offers row has; the earliest delivery of each.
WITH fd AS (SELECT * FROM offer_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1),
kf AS (SELECT sha256(offer || '-' || CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END) AS offer_id, offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand,
              published_at, arrived_at, event_id FROM fd WHERE NOT (offer IS NULL OR offer = ''))
SELECT offer_id, offer, retailer, brand, arrived_at, event_id FROM kf
WHERE offer_id NOT IN (SELECT sha256(offer || '-' || CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END) FROM offers)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY arrived_at, event_id) = 1
