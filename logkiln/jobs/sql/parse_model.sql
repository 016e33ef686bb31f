SELECT id, usable AS matched, timestamp, level, service, message FROM model_readings WHERE model = 'gemma'
