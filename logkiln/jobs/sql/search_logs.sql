SELECT id, parsed_at, level, service, message, source, raw_text
FROM (SELECT *, [lower(word) FOR word IN regexp_extract_all(message, '[A-Za-z0-9]+')] AS words FROM structured_logs)
LEFT JOIN raw_logs USING (id)
WHERE list_has_all(words, ['connection', 'timeout']) AND NOT list_contains(words, 'replay')
