SELECT 'raw_logs' AS table_name, unnest(['id', 'raw_text', 'source', 'ingested_at']) AS column_name,
       unnest([1, 2, 3, 4]) AS ordinal, unnest(['bigint', 'string', 'string', 'timestamp_ntz']) AS data_type,
       true AS required, count(*) AS row_count, 0::BIGINT AS null_count
FROM raw_logs
UNION ALL
SELECT 'structured_logs', unnest(['id', 'timestamp', 'level', 'service', 'message', 'parsed_by', 'parsed_at']),
       unnest([1, 2, 3, 4, 5, 6, 7]), unnest(['bigint', 'string', 'string', 'string', 'string', 'string', 'timestamp_ntz']),
       unnest([true, false, false, false, false, true, true]), count(*),
       count(*) - unnest([count(id), count(timestamp), count(level), count(service), count(message),
                          count(parsed_by), count(parsed_at)])
FROM structured_logs
