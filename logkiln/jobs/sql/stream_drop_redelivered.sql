SELECT id, raw_text, source, ingested_at FROM raw_logs
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT source, raw_text, ingested_at FROM raw_logs) AS earlier
    WHERE earlier.source = raw_logs.source AND earlier.raw_text = raw_logs.raw_text
      AND earlier.ingested_at < raw_logs.ingested_at AND earlier.ingested_at >= raw_logs.ingested_at - INTERVAL 24 HOUR
)
