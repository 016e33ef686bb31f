SELECT * EXCLUDE (earlier), errors / row_count AS error_rate, earlier / 24 AS baseline,
       errors >= 3 AND errors * 24 > 4 * earlier AS is_spike
FROM (
    SELECT service, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count, count(*) FILTER (is_error) AS errors,
           coalesce(sum(errors) OVER (PARTITION BY service ORDER BY hour_start
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS earlier
    FROM silver WHERE event_time IS NOT NULL GROUP BY service, hour_start
)
