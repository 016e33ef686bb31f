SELECT source, count(*) FILTER (NOT moves) AS bronze_kept, count(*) FILTER (moves) AS bronze_archived,
       sum(if(moves, 0, parses))::BIGINT AS silver_kept, sum(if(moves, parses, 0))::BIGINT AS silver_archived,
       count(*) FILTER (is_old AND NOT moves) AS old_pending
FROM (
    SELECT source, count(parsed_at) AS parses,
           ingested_at < (SELECT max(ingested_at)::DATE - 7 FROM raw_logs) AS is_old
    FROM raw_logs LEFT JOIN structured_logs USING (id) GROUP BY id, source, ingested_at
), LATERAL (SELECT is_old AND parses > 0 AS moves)
GROUP BY source
