SELECT id, by_bars[1] AS timestamp, by_bars[2] AS level, by_bars[3] AS service, by_bars[4] AS message, 'bars' AS parsed_by
FROM example_readings WHERE origin = 'pending'
