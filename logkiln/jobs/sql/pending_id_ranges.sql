SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS records, min(ingested_at) AS oldest_at,
       coalesce(max(id) < (SELECT max(id) FROM structured_logs), false) AS is_hole
FROM (SELECT *, id - row_number() OVER (ORDER BY id) AS island FROM pending)
GROUP BY island
