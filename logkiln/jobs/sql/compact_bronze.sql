SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT source) AS sources,
       min(id) AS first_id, max(id) AS last_id, sum(octet_length(encode(raw_text)))::BIGINT AS text_bytes
FROM raw_logs GROUP BY ingest_date
