SELECT event_time::DATE AS event_date, count(*) AS row_count,
       count(*) FILTER (parsed_at >= (SELECT max(parsed_at)::DATE FROM structured_logs)) AS second_load_rows,
       min(id) AS first_id, max(id) AS last_id
FROM silver GROUP BY event_date
