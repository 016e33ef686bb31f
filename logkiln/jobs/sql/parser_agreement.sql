SELECT model, matched, count(*) AS records, count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (same[1]) AS same_timestamp, count(*) FILTER (same[2]) AS same_level,
       count(*) FILTER (same[3]) AS same_service, count(*) FILTER (same[4]) AS same_message,
       count(*) FILTER (list_bool_and(same)) AS same_all
FROM (
    SELECT model, matched, usable,
           [asked.timestamp IS NOT DISTINCT FROM found.timestamp, asked.level = found.level,
            asked.service = found.service, asked.message = found.message] AS same
    FROM model_readings AS asked JOIN parsed_bronze AS found USING (id)
)
GROUP BY model, matched
