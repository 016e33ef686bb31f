SELECT 'id_gaps' AS check_name, coalesce(max(id) - min(id) + 1 - count(*), 0) AS violations FROM raw_logs
UNION ALL SELECT 'pending', count(*) FROM pending
UNION ALL SELECT 'orphans', count(*) FROM structured_logs WHERE id NOT IN (SELECT id FROM raw_logs)
UNION ALL SELECT 'repeated_ids', count(*) FROM (SELECT id FROM structured_logs GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'parsed_before_ingest', count(*) FROM structured_logs JOIN raw_logs USING (id) WHERE parsed_at < ingested_at
UNION ALL
SELECT 'regex_drift', count(*) FROM structured_logs AS kept JOIN parsed_bronze AS fresh USING (id)
WHERE parsed_by = 'regex' AND [kept.timestamp, kept.level, kept.service, kept.message]
      IS DISTINCT FROM [fresh.timestamp, fresh.level, fresh.service, fresh.message]
