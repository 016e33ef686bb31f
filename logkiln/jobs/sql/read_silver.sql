SELECT id, timestamp, level, service, message, parsed_by, parsed_at FROM structured_logs
