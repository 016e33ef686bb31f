SELECT min(id) AS id, source, count(*) AS pieces, string_agg(raw_text, chr(10) ORDER BY id) AS full_text
FROM (
    SELECT *, count(*) FILTER (NOT regexp_matches(raw_text, '^[ \t]*(at |Caused by: |\.\.\. )'))
              OVER (PARTITION BY source, ingested_at ORDER BY id) AS record
    FROM raw_logs
)
GROUP BY source, ingested_at, record HAVING count(*) > 1
