SELECT id AS batch_id, seq, by_pairs[1] AS timestamp, by_pairs[2] AS level, by_pairs[3] AS service, by_pairs[4] AS message
FROM example_readings WHERE origin = 'batch'
UNION ALL
SELECT batch_id, seq, NULL, NULL, NULL, NULL FROM record_batches WHERE raw_text IS NULL
