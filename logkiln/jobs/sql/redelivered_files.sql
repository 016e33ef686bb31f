SELECT file_id, path, landed_at, length(hex(content)) // 2 AS bytes,
       first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id
FROM log_files
QUALIFY bytes > 0 AND file_id != original_file_id
