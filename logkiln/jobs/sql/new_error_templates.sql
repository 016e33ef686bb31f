SELECT service, template, count(*) AS errors, min(parsed_at) AS first_parsed_at, min(id) AS first_id
FROM silver WHERE is_error AND message IS NOT NULL
GROUP BY service, template
HAVING first_parsed_at > (SELECT max(parsed_at) - INTERVAL 72 HOUR FROM structured_logs)
