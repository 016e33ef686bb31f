SELECT source, (row_number() OVER (PARTITION BY source ORDER BY records DESC, shape))::INT AS place, shape, records,
       records / sum(records) OVER (PARTITION BY source) AS share, example_id
FROM (
    SELECT source, regexp_replace(raw_text, '[^[:punct:]]', '', 'g') AS shape, count(*) AS records, min(id) AS example_id
    FROM raw_logs JOIN parsed_bronze USING (id) WHERE NOT matched GROUP BY source, shape
)
QUALIFY place <= 5
