WITH placed AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY id) AS place FROM raw_logs)
SELECT hit_id, distance, id, placed.source, raw_text
FROM (
    SELECT id AS hit_id, source, place, unnest([-3, -2, -1, 0, 1, 2, 3]) AS distance
    FROM placed WHERE id IN (SELECT id FROM structured_logs WHERE level = 'FATAL')
) AS hits
JOIN placed ON placed.source = hits.source AND placed.place = hits.place + distance
