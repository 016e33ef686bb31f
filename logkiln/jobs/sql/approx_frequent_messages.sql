SELECT message, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM structured_logs WHERE message IS NOT NULL GROUP BY message
QUALIFY estimated_rows * 1000 > total_rows
