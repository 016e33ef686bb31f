SELECT call_id, unfenced, usable, timestamp, level, service, message FROM call_readings
