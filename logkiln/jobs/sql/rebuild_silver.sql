SELECT id, if(earlier.parsed_at IS NULL, 'new', 'changed') AS difference,
       fresh.timestamp, fresh.level, fresh.service, fresh.message
FROM parsed_bronze AS fresh LEFT JOIN first_parses AS earlier USING (id)
WHERE [fresh.timestamp, fresh.level, fresh.service, fresh.message]
      IS DISTINCT FROM [earlier.timestamp, earlier.level, earlier.service, earlier.message]
