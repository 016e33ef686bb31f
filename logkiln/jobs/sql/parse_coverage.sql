SELECT *, fallbacks / parsed AS fallback_rate, lag(fallbacks / parsed) OVER days AS previous_rate,
       coalesce(4 * (fallbacks * lag(parsed) OVER days - lag(fallbacks) OVER days * parsed)
                > parsed * lag(parsed) OVER days, false) AS drifted
FROM (
    SELECT source, ingested_at::DATE AS ingest_date, count(*) AS parsed, count(*) FILTER (is_fallback) AS fallbacks
    FROM first_parses GROUP BY source, ingest_date
)
WINDOW days AS (PARTITION BY source ORDER BY ingest_date)
