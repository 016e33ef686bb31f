SELECT key AS json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS line_count, count(DISTINCT file_id) AS file_count, min(landed_at) AS first_landed_at
FROM trimmed_lines JOIN json_members ON origin = 'line' AND text = line
GROUP BY json_key, value_type
