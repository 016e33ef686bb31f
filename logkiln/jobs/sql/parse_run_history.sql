SELECT parsed_at, parsed_by, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       count(*) FILTER (is_fallback) AS fallbacks, count(*) FILTER (parse > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY parsed_at) AS parse FROM silver)
GROUP BY parsed_at, parsed_by
