SELECT service, template, count(*) AS row_count, count(DISTINCT message) AS variants,
       count(*) FILTER (is_error) AS errors, min(id) AS first_id, max(id) AS last_id
FROM silver WHERE message IS NOT NULL GROUP BY service, template
