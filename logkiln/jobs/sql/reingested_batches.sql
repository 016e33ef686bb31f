SELECT first_id, source, ingested_at, records,
       first(first_id) OVER (PARTITION BY content ORDER BY ingested_at, first_id) AS original_first_id
FROM (
    SELECT source, ingested_at, min(id) AS first_id, count(*) AS records, list(raw_text ORDER BY id) AS content
    FROM raw_logs GROUP BY source, ingested_at
)
QUALIFY first_id != original_first_id
