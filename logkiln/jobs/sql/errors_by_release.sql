SELECT service, running.tag AS release_tag, count(*) AS row_count, count(*) FILTER (is_error) AS errors,
       errors / row_count AS error_rate
FROM (
    SELECT service, is_error, regexp_extract(message, 'release=([0-9.]+)', 1) AS tag,
           max({'at': event_time, 'tag': tag}) FILTER (tag != '') OVER (PARTITION BY service ORDER BY event_time) AS running
    FROM silver WHERE event_time IS NOT NULL
)
GROUP BY service, release_tag
