SELECT service, (row_number() OVER (PARTITION BY service ORDER BY errors DESC, template))::INT AS place, template, errors,
       errors / sum(errors) OVER (PARTITION BY service) AS share, example
FROM (
    SELECT service, template, count(*) AS errors, first(message ORDER BY id, parsed_at) AS example
    FROM silver WHERE is_error AND message IS NOT NULL GROUP BY service, template
)
QUALIFY place <= 5
