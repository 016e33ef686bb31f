WITH RECURSIVE requests AS (
    SELECT request_id, min(parent) FILTER (NOT regexp_full_match(parent, '0*') AND parent != request_id) AS parent
    FROM (SELECT request_id, regexp_extract(message, 'parent=([0-9a-f]+)', 1) AS parent FROM silver)
    WHERE request_id IS NOT NULL GROUP BY request_id
), roots AS (
    (SELECT request_id FROM requests UNION SELECT parent FROM requests WHERE parent IS NOT NULL)
    EXCEPT SELECT request_id FROM requests WHERE parent IS NOT NULL
), descent AS (
    SELECT request_id, request_id AS root_id, 0 AS depth FROM roots
    UNION ALL
    SELECT requests.request_id, root_id, depth + 1 FROM descent JOIN requests ON parent = descent.request_id
)
SELECT request_id, root_id, depth FROM requests LEFT JOIN descent USING (request_id)
