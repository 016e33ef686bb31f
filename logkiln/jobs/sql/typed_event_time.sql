SELECT id, parsed_at, event_time,
       CASE WHEN event_time IS NOT NULL THEN 'ok' WHEN coalesce(timestamp, '') = '' THEN 'missing' ELSE 'invalid' END AS status
FROM silver
