SELECT date_trunc('hour', moved_at) AS hour_start, count(*) FILTER (enters) AS entered,
       count(*) FILTER (NOT enters) AS cleared, (sum(entered - cleared) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM (
    SELECT ingested_at AS moved_at, true AS enters FROM raw_logs
    UNION ALL SELECT greatest(ingested_at, parsed_at), false FROM first_parses
)
GROUP BY hour_start
