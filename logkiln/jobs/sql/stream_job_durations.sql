SELECT job.id AS job_id, min(event_time) FILTER (job.state = 'started') AS started_at,
       max(event_time) FILTER (job.state != 'started') AS ended_at,
       coalesce(first(job.state ORDER BY event_time DESC, job.state) FILTER (job.state != 'started'), 'running') AS outcome,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM (
    SELECT event_time, regexp_extract(message, 'job=([0-9]+) state=(started|finished|failed)', ['id', 'state']) AS job
    FROM silver WHERE event_time IS NOT NULL
)
WHERE job.id != '' GROUP BY job_id
