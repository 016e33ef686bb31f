SELECT source, ingested_at, count(*) AS records, min(id) AS first_id, max(id) AS last_id,
       max(id) - min(id) + 1 = count(*) AS contiguous, sum(octet_length(encode(raw_text)))::BIGINT AS text_bytes,
       (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (PARTITION BY source ORDER BY ingested_at))) / 1e6 AS gap_seconds
FROM raw_logs GROUP BY source, ingested_at
