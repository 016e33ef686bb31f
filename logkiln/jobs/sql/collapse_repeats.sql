SELECT min(id) AS first_id, max(id) AS last_id, source, raw_text, count(*) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY id)
              - row_number() OVER (PARTITION BY source, raw_text ORDER BY id) AS island
    FROM raw_logs
)
GROUP BY source, raw_text, island HAVING count(*) > 1
