-- Every row of each layer is listed with the first and last stage after which it is there.
WITH stored AS (
    SELECT id, ingested_at < (SELECT max(ingested_at)::DATE - 7 FROM raw_logs)
               AND id IN (SELECT id FROM structured_logs) AS archived
    FROM raw_logs
), loaded AS (
    SELECT row_number() OVER (ORDER BY id, seq) + (SELECT coalesce(max(id), 0) FROM raw_logs) AS new_id, level
    FROM pattern_readings
    WHERE origin = 'batch' AND id NOT IN (SELECT batch_id FROM record_batches WHERE raw_text IS NULL)
), lifetimes(layer, id, level, since, until) AS (
    SELECT 'bronze', id, NULL, 1, if(archived, 3, 7) FROM stored
    UNION ALL SELECT 'bronze', new_id, NULL, 6, 7 FROM loaded
    UNION ALL SELECT 'silver', id, level, 1,
        CASE WHEN archived IS NULL OR parsed_at > min(parsed_at) OVER (PARTITION BY id) THEN 2
             WHEN archived THEN 3 ELSE 4 END
    FROM structured_logs LEFT JOIN stored USING (id)
    UNION ALL SELECT 'silver', id, level, 5, 7 FROM parsed_bronze JOIN stored USING (id) WHERE NOT archived
    UNION ALL SELECT 'silver', new_id, level, 7, 7 FROM loaded
), stages(stage_no, stage) AS (
    VALUES (1, 'start'), (2, 'compact_bronze'), (3, 'repair_silver_repeats'), (4, 'archive_old_logs'),
           (5, 'rebuild_silver'), (6, 'ingest_records'), (7, 'promote_regex')
)
SELECT stage_no, stage, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows, max(id) FILTER (layer = 'bronze') AS max_id,
       count(DISTINCT id) - count(DISTINCT id) FILTER (layer = 'silver') AS pending,
       count(*) FILTER (level IN ('ERROR', 'FATAL')) AS errors
FROM stages LEFT JOIN lifetimes ON stage_no BETWEEN since AND until
GROUP BY stage_no, stage
