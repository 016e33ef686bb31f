SELECT id, timestamp, level, service, message, 'regex' AS parsed_by FROM pending JOIN parsed_bronze USING (id)
