WITH RECURSIVE bursts AS (
    SELECT *, row_number() OVER (ORDER BY started_at, service) AS burst FROM (
        SELECT service, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS errors, min(id) AS first_id
        FROM (
            SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service ORDER BY event_time) AS burst
            FROM (
                SELECT *, event_time > lag(event_time) OVER (PARTITION BY service ORDER BY event_time) + INTERVAL 300 SECOND AS opens
                FROM silver WHERE is_error AND event_time IS NOT NULL
            )
        )
        GROUP BY service, burst HAVING count(*) >= 3
    ) WHERE service NOT IN ('', 'unknown')
), calls AS (
    SELECT DISTINCT service AS caller, regexp_extract(message, 'peer=([^ ]+)', 1) AS called FROM structured_logs
), links AS (
    SELECT one.burst, other.burst AS neighbour
    FROM (FROM calls UNION SELECT called, caller FROM calls)
    JOIN bursts AS one ON one.service = caller JOIN bursts AS other ON other.service = called
    WHERE one.started_at <= other.ended_at AND other.started_at <= one.ended_at
), reachable(burst, reached) AS (
    SELECT burst, burst FROM bursts
    UNION
    SELECT reachable.burst, neighbour FROM reachable JOIN links ON links.burst = reached
)
SELECT arg_min(service, burst) AS origin_service, min(started_at) AS started_at, max(ended_at) AS ended_at,
       count(*) AS bursts, count(DISTINCT service) AS services, sum(errors)::BIGINT AS errors
FROM bursts JOIN (SELECT burst, min(reached) AS incident FROM reachable GROUP BY burst) USING (burst)
GROUP BY incident
