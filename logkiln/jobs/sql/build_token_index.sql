SELECT lower(word) AS token, count(DISTINCT id) AS id_count, min(id) AS first_id, max(id) AS last_id
FROM (SELECT id, unnest(regexp_extract_all(message, '[A-Za-z0-9]+')) AS word FROM structured_logs)
GROUP BY token
