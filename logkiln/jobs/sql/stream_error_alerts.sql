SELECT service, window_start, count(*) AS row_count, count(*) FILTER (is_error) AS errors
FROM (
    SELECT service, is_error, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM silver WHERE event_time IS NOT NULL
)
GROUP BY service, window_start HAVING errors >= 3 AND 4 * errors >= row_count
