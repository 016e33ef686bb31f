SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, service, level, count(*) AS row_count
FROM parsed_bronze JOIN event_times USING (timestamp)
WHERE origin = 'bronze' AND event_time IS NOT NULL
GROUP BY window_start, service, level
