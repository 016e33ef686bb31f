SELECT run_id, run_at, parser_name,
       CASE WHEN parser_name IN ('dspy', 'gemma', 'llm') THEN 'dspy-gemma'
            WHEN parser_name IS NULL OR parser_name = 'regex' THEN 'regex' END AS parser,
       CASE WHEN parser_name IN ('dspy', 'gemma', 'llm') THEN coalesce(model, 'gemma') END AS model,
       (SELECT count(*) FROM pending WHERE ingested_at <= run_at) AS due_rows
FROM run_schedule
