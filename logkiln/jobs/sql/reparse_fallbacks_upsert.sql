SELECT id, if(id IN (SELECT id FROM pending), 'inserted', 'updated') AS action, timestamp, level, service, message,
       'dspy-gemma' AS parsed_by
FROM model_readings
WHERE model = 'gemma' AND usable
  AND id NOT IN (SELECT id FROM structured_logs WHERE parsed_by != 'regex' OR timestamp IS NOT NULL)
