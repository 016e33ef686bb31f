SELECT id, source, timestamp, level, service, message, 'regex' AS parsed_by
FROM pattern_readings JOIN file_records ON id = record_no
WHERE origin = 'file'
