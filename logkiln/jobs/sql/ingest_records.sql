SELECT row_number() OVER (ORDER BY batch_id, seq) + (SELECT coalesce(max(id), 0) FROM raw_logs) AS id,
       raw_text, coalesce(source, 'manual') AS source
FROM record_batches
WHERE batch_id NOT IN (SELECT batch_id FROM record_batches WHERE raw_text IS NULL)
