SELECT id, raw_text, source, ingested_at FROM raw_logs ORDER BY id LIMIT 20
