SELECT new_id AS id, id AS old_id, raw_text, source, ingested_at, timestamp, level, service, message, parsed_by, parsed_at
FROM (
    SELECT *, row_number() OVER (ORDER BY id) + (
        SELECT count(*) FROM record_batches
        WHERE batch_id NOT IN (SELECT batch_id FROM record_batches WHERE raw_text IS NULL)
    ) AS new_id
    FROM raw_logs
) LEFT JOIN structured_logs USING (id)
