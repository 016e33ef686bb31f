SELECT id, timestamp, level, service, message, parsed_by, parsed_at, parses - 1 AS removed
FROM first_parses JOIN (SELECT id, count(*) AS parses FROM structured_logs GROUP BY id) USING (id)
