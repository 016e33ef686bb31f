SELECT id, source, event_time, (epoch_us(max(event_time) OVER ahead) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM first_parses WHERE event_time <= ingested_at
WINDOW ahead AS (PARTITION BY source ORDER BY ingested_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_seconds > 600
