-- Distinct deliveries per publication hour: on time, late (over 6 hours) and unusable.
WITH fd AS (SELECT * FROM offer_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)
SELECT time_bucket(INTERVAL 1 HOUR, published_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE NOT (offer IS NULL OR offer = '')
                          AND arrived_at <= published_at + INTERVAL 6 HOUR) AS on_time,
       count(*) FILTER (WHERE NOT (offer IS NULL OR offer = '')
                          AND arrived_at > published_at + INTERVAL 6 HOUR) AS late,
       count(*) FILTER (WHERE offer IS NULL OR offer = '') AS bad
FROM fd GROUP BY ALL
