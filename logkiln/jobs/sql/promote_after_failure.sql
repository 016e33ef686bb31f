SELECT attempt, attempt <= 2 AND waiting > 0 AS failed, if(attempt = 3, waiting, 0) AS added,
       stored + if(attempt >= 3, waiting, 0) AS silver_rows, if(attempt >= 3, 0, waiting) AS pending
FROM (
    SELECT unnest([1, 2, 3, 4]) AS attempt, (SELECT count(*) FROM pending) AS waiting,
           (SELECT count(*) FROM structured_logs) AS stored
)
