SELECT row_number() OVER (ORDER BY batch_id, seq) + (SELECT coalesce(max(id), 0) FROM raw_logs) AS id, batch_id, seq
FROM record_batches
