-- White space is written [\pZ\t-\r\x1c-\x1f\x85]: Unicode White_Space plus U+001C-U+001F.

-- Deliveries; text is null unless the content is valid UTF-8.
files AS (
    SELECT file_id, landed_at, try(decode(content)) AS text,
           coalesce(nullif(source_label, ''), string_split(path, '/')[-1]) AS source
    FROM log_files
),
file_lines AS (
    SELECT file_id, landed_at, source, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT * EXCLUDE (text),
               string_split(regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
        FROM files WHERE text != ''
    )
),
trimmed_lines AS (
    SELECT * FROM (
        SELECT * REPLACE (regexp_replace(line, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS line)
        FROM file_lines
    ) WHERE line != ''
),
answers AS (
    SELECT DISTINCT call_id, log_id, model,
           regexp_replace(regexp_replace(reply, '(?im)^```(?:json)?|```$', '', 'g'),
                          '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS unfenced
    FROM model_replies WHERE reply IS NOT NULL
),

-- The texts that are one strict JSON object. DuckDB also takes trailing commas and other spellings of NaN.
json_objects AS NOT MATERIALIZED (
    SELECT DISTINCT origin, text
    FROM (
        SELECT 'line' AS origin, line AS text FROM trimmed_lines
        UNION ALL SELECT 'reply', unfenced FROM answers
        UNION ALL SELECT 'bronze', raw_text FROM raw_logs
    )
    WHERE regexp_matches(text, '^[ \t\r\n]*\{') AND json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"|NaN|Infinity', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
),
-- Their top-level members, the last of equal keys. filled is null for a value that says nothing.
json_members AS NOT MATERIALIZED (
    SELECT origin, text, key, json_type(value) AS kind, value ->> '$' AS content,
           CASE WHEN value::VARCHAR NOT IN ('""', '0', '-0', '0.0', '-0.0', 'false', '[]', '{}') THEN content END AS filled
    FROM (
        SELECT origin, text, unnest(keys) AS key, unnest(members) AS value, generate_subscripts(keys, 1) AS place
        FROM (SELECT *, json_keys(text) AS keys, json_extract(text, '$.*') AS members FROM json_objects)
    )
    QUALIFY place = max(place) OVER (PARTITION BY origin, text, key)
),

file_records AS (
    SELECT file_id, line_no, landed_at, source, row_number() OVER (ORDER BY file_id, line_no) AS record_no,
           coalesce(carried.filled, line) AS raw_text,
           coalesce(carried.key, CASE WHEN line IN (SELECT text FROM json_objects WHERE origin = 'line') THEN 'no_key'
                                      WHEN starts_with(line, '{') THEN 'broken' ELSE 'plain' END) AS taken_from
    FROM trimmed_lines LEFT JOIN (
        SELECT text, key, filled FROM json_members
        WHERE origin = 'line' AND key IN ('raw', 'raw_text', 'message') AND filled IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY list_position(['raw', 'raw_text', 'message'], key)) = 1
    ) AS carried ON text = line
),

-- What the default pattern reads. A row is known by its origin and by id and seq within that.
pattern_readings AS NOT MATERIALIZED (
    SELECT origin, id, seq, matched,
           if(matched, trimmed[1], NULL) AS timestamp, if(matched, trimmed[2], 'UNKNOWN') AS level,
           if(matched, trimmed[3], 'unknown') AS service, if(matched, trimmed[4], trimmed[5]) AS message
    FROM (
        SELECT *, found.l != '' AS matched,
               [regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
                FOR piece IN [found.t, found.l, found.s, found.m, raw_text]] AS trimmed
        FROM (
            SELECT *, regexp_extract(
                raw_text,
                replace('\[([^\]]+)\]\s+([A-Z]+)\s+\(([^)]+)\):\s*([^\n]+)', '\s', '[\pZ\t-\r\x1c-\x1f\x85]'),
                ['t', 'l', 's', 'm']) AS found
            FROM (
                SELECT 'bronze' AS origin, id, 0 AS seq, raw_text FROM raw_logs
                UNION ALL SELECT 'batch', batch_id, seq, coalesce(raw_text, '') FROM record_batches
                UNION ALL SELECT 'file', record_no, 0, raw_text FROM file_records
            )
        )
    )
),
parsed_bronze AS (SELECT * EXCLUDE (origin, seq) FROM pattern_readings WHERE origin = 'bronze'),

-- What each model call reads, and the latest reading of each model and record.
call_readings AS (
    SELECT call_id, id, model, unfenced, unfenced IN (SELECT text FROM json_objects WHERE origin = 'reply') AS usable,
           timestamp, upper(replace(coalesce(level, 'UNKNOWN'), 'ß', 'SS')) AS level,
           coalesce(service, 'unknown') AS service,
           coalesce(message, regexp_replace(raw_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS message
    FROM answers JOIN raw_logs ON id = log_id LEFT JOIN (
        SELECT text, max(content) FILTER (key = 'timestamp') AS timestamp, max(filled) FILTER (key = 'level') AS level,
               max(filled) FILTER (key = 'service') AS service, max(filled) FILTER (key = 'message') AS message
        FROM json_members WHERE origin = 'reply' GROUP BY text
    ) ON text = unfenced
),
model_readings AS (SELECT * FROM call_readings QUALIFY call_id = max(call_id) OVER (PARTITION BY model, id)),

pending AS (SELECT * FROM raw_logs WHERE id NOT IN (SELECT id FROM structured_logs)),

-- What the two example parsers read from pending rows and from waiting records.
example_readings AS NOT MATERIALIZED (
    SELECT origin, id, seq,
           [if(regexp_full_match(value, '"(?:[^"\\]|\\[^\n])*"'), regexp_replace(value[2:-2], '\\(["\\])', '\1', 'g'), value)
            FOR value IN [[pair[len(key) + 1:] FOR pair IN pairs IF starts_with(pair, key)][-1]
                          FOR key IN ['ts=', 'level=', 'service=', 'msg=']]] AS by_pairs,
           if(len(pieces) < 4, [NULL, NULL, NULL, raw_text],
              [trim(piece, ' ') FOR piece IN pieces[1:3] || [array_to_string(pieces[4:], ' | ')]]) AS by_bars
    FROM (
        SELECT *, regexp_extract_all(raw_text, '[a-z]+=(?:"(?:[^"\\]|\\[^\n])*"|[^ ]*)') AS pairs,
               string_split(raw_text, ' | ') AS pieces
        FROM (
            SELECT 'pending' AS origin, id, 0 AS seq, raw_text FROM pending
            UNION ALL SELECT 'batch', batch_id, seq, raw_text FROM record_batches WHERE raw_text IS NOT NULL
        )
    )
),

-- The UTC moment that each timestamp text names, if any.
event_times AS NOT MATERIALIZED (
    SELECT origin, timestamp,
           CASE WHEN zone_minutes <= 18 * 60 THEN
               try_strptime(clock.day || ' ' || clock.time, '%Y-%m-%d %H:%M:%S')
               + to_microseconds(rpad(clock.fraction, 6, '0')::BIGINT)
               - to_minutes(if(clock.sign = '-', -zone_minutes, zone_minutes))
           END AS event_time
    FROM (
        SELECT *, regexp_extract(
                   timestamp,
                   '^((?:19|2\d)\d\d-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))?$',
                   ['day', 'time', 'fraction', 'sign', 'hours', 'minutes']) AS clock,
               ('0' || clock['hours'])::INT * 60 + ('0' || clock['minutes'])::INT AS zone_minutes
        FROM (SELECT 'silver' AS origin, timestamp FROM structured_logs UNION SELECT 'bronze', timestamp FROM parsed_bronze)
    )
),

-- Silver with everything that its text fields say.
silver AS (
    SELECT structured_logs.*, event_time,
           coalesce(level IN ('ERROR', 'FATAL'), false) AS is_error,
           coalesce(timestamp IS NULL AND level = 'UNKNOWN' AND service = 'unknown', false) AS is_fallback,
           regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '<*>', 'g') AS template,
           nullif(regexp_replace(regexp_extract(message, 'req=([0-9a-f]+)', 1), '^0+$', ''), '') AS request_id
    FROM structured_logs LEFT JOIN (SELECT * FROM event_times WHERE origin = 'silver') USING (timestamp)
),
first_parses AS (
    SELECT * FROM silver JOIN raw_logs USING (id) QUALIFY parsed_at = min(parsed_at) OVER (PARTITION BY id)
)
