SELECT id AS batch_id, seq, by_bars[1] AS timestamp, by_bars[2] AS level, by_bars[3] AS service, by_bars[4] AS message
FROM example_readings WHERE origin = 'batch'
UNION ALL
SELECT batch_id, seq, NULL, NULL, NULL, NULL FROM record_batches WHERE raw_text IS NULL
