SELECT source, records,
       ingest[ceil(50 * records / 100)::BIGINT] AS ingest_p50, ingest[ceil(95 * records / 100)::BIGINT] AS ingest_p95,
       parse[ceil(50 * records / 100)::BIGINT] AS parse_p50, parse[ceil(95 * records / 100)::BIGINT] AS parse_p95
FROM (
    SELECT source, count(*) AS records,
           list_sort(list((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6)) AS ingest,
           list_sort(list((epoch_us(parsed_at) - epoch_us(ingested_at)) / 1e6)) AS parse
    FROM first_parses WHERE event_time IS NOT NULL GROUP BY source
)
