SELECT service, event_time AS last_seen_at, level AS last_level, message AS last_message,
       max(event_time) FILTER (is_error) OVER (PARTITION BY service) AS last_error_at,
       count(*) OVER (PARTITION BY service) AS row_count
FROM silver WHERE service IS NOT NULL AND event_time <= parsed_at
QUALIFY row_number() OVER (PARTITION BY service ORDER BY event_time DESC, id DESC, parsed_at DESC) = 1
