SELECT event_time::DATE AS event_date, service, level, count(*) AS row_count,
       min(event_time) AS first_at, max(event_time) AS last_at
FROM silver WHERE event_time IS NOT NULL GROUP BY event_date, service, level
