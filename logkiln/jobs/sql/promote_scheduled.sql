WITH offers AS (
    SELECT id, run_id, run_at, timestamp, level, service, message, 'regex' AS parsed_by
    FROM pending JOIN parsed_bronze USING (id) JOIN run_schedule ON ingested_at <= run_at
    WHERE coalesce(parser_name, 'regex') = 'regex'
    UNION ALL
    SELECT id, run_id, run_at, timestamp, level, service, message, 'dspy-gemma'
    FROM pending JOIN model_readings USING (id)
    JOIN run_schedule ON ingested_at <= run_at AND model_readings.model = coalesce(run_schedule.model, 'gemma')
    WHERE parser_name IN ('dspy', 'gemma', 'llm')
)
SELECT * EXCLUDE (run_at) FROM offers QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at, run_id) = 1
