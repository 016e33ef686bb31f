SELECT id, by_pairs[1] AS timestamp, by_pairs[2] AS level, by_pairs[3] AS service, by_pairs[4] AS message,
       'pairs' AS parsed_by
FROM example_readings WHERE origin = 'pending'
