-- The feed with each delivery (event id) once.
WITH fd AS (SELECT * FROM offer_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)
SELECT event_id, published_at, arrived_at, source, offer, retailer, brand FROM fd
