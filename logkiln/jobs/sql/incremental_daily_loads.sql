SELECT load_date, files, ingested,
       if(ingested > 0, so_far - ingested + 1, NULL) AS first_id, if(ingested > 0, so_far, NULL) AS last_id,
       ingested AS promoted, unmatched, 0::BIGINT AS promoted_again, so_far AS silver_rows
FROM (
    SELECT files.landed_at::DATE AS load_date, count(DISTINCT file_id) AS files, count(record_no) AS ingested,
           count(*) FILTER (NOT matched) AS unmatched, (sum(ingested) OVER (ORDER BY load_date))::BIGINT AS so_far
    FROM files LEFT JOIN file_records USING (file_id) LEFT JOIN pattern_readings ON origin = 'file' AND id = record_no
    GROUP BY load_date
)
