SELECT id AS batch_id, seq, matched, timestamp, level, service, message FROM pattern_readings WHERE origin = 'batch'
