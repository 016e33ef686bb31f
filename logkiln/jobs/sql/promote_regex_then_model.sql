SELECT id, timestamp, level, service, message, 'regex' AS parsed_by
FROM pending JOIN parsed_bronze USING (id) WHERE matched
UNION ALL
SELECT id, timestamp, level, service, message, 'dspy-gemma'
FROM pending JOIN model_readings USING (id)
WHERE model = 'gemma' AND id IN (SELECT id FROM parsed_bronze WHERE NOT matched)
