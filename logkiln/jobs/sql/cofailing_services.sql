WITH failures AS (
    SELECT id, parsed_at, service, event_time, count(*) OVER (PARTITION BY service) AS errors
    FROM silver WHERE is_error AND service IS NOT NULL AND event_time IS NOT NULL
)
SELECT early.service, late.service AS other_service, count(DISTINCT (early.id, early.parsed_at)) AS followed,
       early.errors, followed / early.errors AS share
FROM failures AS early JOIN failures AS late
  ON late.event_time > early.event_time AND late.event_time <= early.event_time + INTERVAL 10 SECOND
WHERE early.service != late.service
GROUP BY early.service, late.service, early.errors
