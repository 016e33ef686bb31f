WITH course AS (
    SELECT request_id, [service, level] AS state, lag([service, level], 1, ['start']) OVER in_order AS previous,
           lead(id) OVER in_order IS NULL AS is_last
    FROM silver WHERE request_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY request_id ORDER BY event_time, id, parsed_at)
), steps AS (
    SELECT request_id, previous, state FROM course UNION ALL SELECT request_id, state, ['end'] FROM course WHERE is_last
)
SELECT request_id, count(*) - 1 AS row_count, avg(-ln(probability)) AS surprise
FROM (SELECT *, count(*) OVER (PARTITION BY previous, state) / count(*) OVER (PARTITION BY previous) AS probability FROM steps)
GROUP BY request_id
