SELECT service, event_time AS silent_from, lead(event_time) OVER (PARTITION BY service ORDER BY event_time) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(event_time) OVER ())) - epoch_us(event_time)) / 1e6 AS silent_seconds
FROM (
    SELECT DISTINCT service, event_time FROM silver
    WHERE service IS NOT NULL AND event_time BETWEEN parsed_at - INTERVAL 7 DAY AND parsed_at
)
QUALIFY silent_seconds > 7200
