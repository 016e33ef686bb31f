SELECT ['service_level', 'service', 'level', 'all'][grouping(service, level) + 1] AS scope, service, level,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM structured_logs) AS share
FROM structured_logs GROUP BY CUBE (service, level) HAVING count(*) > 0
