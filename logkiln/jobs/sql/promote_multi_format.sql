WITH as_json AS (
    SELECT text AS raw_text,
           [max(content) FILTER (key = 'time'), max(content) FILTER (key = 'severity'),
            max(content) FILTER (key = 'app'), max(content) FILTER (key = 'msg')] AS members
    FROM json_members WHERE origin = 'bronze' AND kind = 'VARCHAR' GROUP BY text
), readings AS (
    SELECT id, string_split(raw_text, ' | ') AS pieces,
           CASE WHEN matched THEN [timestamp, level, service, message, 'regex']
                WHEN members[4] IS NOT NULL THEN members || ['json']
                WHEN len(pieces) >= 4 THEN
                    [regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
                     FOR piece IN pieces[1:3] || [array_to_string(pieces[4:], ' | '), 'bars']]
                ELSE [NULL, NULL, NULL, message, 'fallback'] END AS fields
    FROM pending JOIN parsed_bronze USING (id) LEFT JOIN as_json USING (raw_text)
)
SELECT id, fields[1] AS timestamp, upper(replace(coalesce(nullif(fields[2], ''), 'UNKNOWN'), 'ß', 'SS')) AS level,
       coalesce(nullif(fields[3], ''), 'unknown') AS service, fields[4] AS message, fields[5] AS parsed_by
FROM readings
