-- Distinct requests per hour of asking: on time and late (logged over 2 hours after).
WITH r AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY logged_at) = 1)
SELECT time_bucket(INTERVAL 1 HOUR, asked_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, asked_at) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE logged_at <= asked_at + INTERVAL 2 HOUR) AS requests,
       count(*) FILTER (WHERE logged_at > asked_at + INTERVAL 2 HOUR) AS late
FROM r GROUP BY ALL
