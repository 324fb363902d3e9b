-- Per landed file: rows, replays, unusable rows, late rows and arrival span.
SELECT source, count(*) AS rows, count(*) - count(DISTINCT event_id) AS replays,
       count(*) FILTER (WHERE offer IS NULL OR offer = '') AS bad,
       count(*) FILTER (WHERE arrived_at > published_at + INTERVAL 6 HOUR) AS late,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM offer_feed GROUP BY source
