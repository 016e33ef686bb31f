SELECT id AS batch_id, seq, timestamp, level, service, message FROM pattern_readings WHERE origin = 'batch' AND NOT matched
