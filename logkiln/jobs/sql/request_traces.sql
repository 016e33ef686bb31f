SELECT request_id, count(*) AS row_count, count(*) FILTER (is_error) AS errors,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       string_agg(name, '>' ORDER BY event_time, id, parsed_at) FILTER (name IS DISTINCT FROM previous) AS service_path
FROM (
    SELECT *, coalesce(service, 'unknown') AS name,
           lag(name) OVER (PARTITION BY request_id ORDER BY event_time, id, parsed_at) AS previous
    FROM silver WHERE request_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY request_id
