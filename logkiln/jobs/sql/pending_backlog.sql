SELECT source, count(*) AS bronze_rows, max(id) AS max_id, count(*) FILTER (waits) AS pending,
       count(*) FILTER (waits AND id < (SELECT coalesce(max(id), 0) FROM structured_logs)) AS holes,
       sum(if(waits, octet_length(encode(raw_text)), 0))::BIGINT AS pending_bytes,
       min(ingested_at) FILTER (waits) AS oldest_pending_at
FROM (SELECT *, id NOT IN (SELECT id FROM structured_logs) AS waits FROM raw_logs)
GROUP BY source
