WITH RECURSIVE calls AS (
    SELECT service AS caller, regexp_extract(message, 'peer=([^ ]+)', 1) AS called, count(*) AS direct_calls
    FROM structured_logs WHERE service NOT IN ('', 'unknown') AND called NOT IN ('', service) GROUP BY caller, called
), routes(caller, called, hops) USING KEY (caller, called) AS (
    SELECT caller, called, 1 FROM calls
    UNION ALL
    SELECT DISTINCT routes.caller, calls.called, routes.hops + 1
    FROM routes JOIN calls ON calls.caller = routes.called AND calls.called != routes.caller
    ANTI JOIN recurring.routes AS known ON known.caller = routes.caller AND known.called = calls.called
)
SELECT called AS failed_service, caller AS affected_service, hops, coalesce(direct_calls, 0) AS direct_calls
FROM routes LEFT JOIN calls USING (caller, called)
