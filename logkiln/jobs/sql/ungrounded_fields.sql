SELECT id, parsed_at, parsed_by, field, value
FROM (
    SELECT *, unnest(['timestamp', 'level', 'service', 'message']) AS field,
           unnest([timestamp, nullif(level, 'UNKNOWN'), nullif(service, 'unknown'), message]) AS value
    FROM structured_logs JOIN raw_logs USING (id) WHERE parsed_by != 'regex'
)
WHERE NOT if(field = 'level', contains(upper(replace(raw_text, 'ß', 'SS')), upper(replace(value, 'ß', 'SS'))),
             contains(raw_text, value))
