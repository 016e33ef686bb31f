WITH services AS (
    SELECT *, [left(name, place) || substr(name, place + 2) FOR place IN range(length(name) + 1)] AS forms
    FROM (
        SELECT service, count(*) AS row_count,
               lower(regexp_replace(service, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS name
        FROM structured_logs WHERE service IS NOT NULL GROUP BY service
    )
)
SELECT rare.service, rare.row_count, busy.service AS likely_service, busy.row_count AS likely_row_count
FROM services AS rare JOIN services AS busy ON busy.row_count >= 10 * rare.row_count AND list_has_any(rare.forms, busy.forms)
QUALIFY row_number() OVER (PARTITION BY rare.service ORDER BY busy.row_count DESC, busy.service) = 1
