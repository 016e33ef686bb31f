SELECT id, timestamp, level, service, message, 'dspy-gemma' AS parsed_by
FROM pending JOIN model_readings USING (id)
WHERE model = 'gemma'
