SELECT parsed_by, source, level, count(*) AS row_count, sum(raw_bytes)::BIGINT AS total_raw_bytes
FROM (
    SELECT parsed_by, NULL AS source, level, NULL AS raw_bytes FROM structured_logs
    UNION ALL SELECT 'regex', source, level, strlen(raw_text) FROM pending JOIN parsed_bronze USING (id)
)
GROUP BY parsed_by, source, level
