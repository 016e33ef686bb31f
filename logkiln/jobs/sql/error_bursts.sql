SELECT service, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS errors, min(id) AS first_id
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service ORDER BY event_time) AS burst
    FROM (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY service ORDER BY event_time) + INTERVAL 300 SECOND AS opens
        FROM silver WHERE is_error AND event_time IS NOT NULL
    )
)
GROUP BY service, burst HAVING count(*) >= 3
