SELECT file_id,
       CASE WHEN count(text) = 0 THEN 'rejected' WHEN count(record_no) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       count(record_no) AS records, min(record_no) AS first_id, max(record_no) AS last_id
FROM files LEFT JOIN file_records USING (file_id)
GROUP BY file_id
