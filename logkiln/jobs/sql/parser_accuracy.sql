WITH readings AS (
    SELECT 'regex' AS parser, id, [timestamp, level, service, message] AS fields FROM parsed_bronze
    UNION ALL SELECT 'model:' || model, id, [timestamp, level, service, message] FROM model_readings
)
SELECT parser, field, count(*) AS labelled, count(*) FILTER (reading = truth) AS correct, correct / labelled AS accuracy
FROM (
    SELECT parser, unnest(['timestamp', 'level', 'service', 'message']) AS field, unnest(fields) AS reading,
           unnest([timestamp, level, service, message]) AS truth
    FROM readings JOIN (SELECT DISTINCT * FROM parse_labels) ON id = log_id
)
WHERE truth IS NOT NULL GROUP BY parser, field
