SELECT record_no + (SELECT coalesce(max(id), 0) FROM raw_logs) AS id, raw_text, source FROM file_records
