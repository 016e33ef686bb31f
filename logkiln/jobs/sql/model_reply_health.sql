SELECT model,
       CASE WHEN reply IS NULL THEN 'failed'
            WHEN unfenced IN (SELECT text FROM json_objects WHERE origin = 'reply')
                THEN if(regexp_matches(reply, '(?m)^```|```$'), 'fenced', 'clean')
            WHEN unfenced LIKE '{%' THEN 'malformed' WHEN unfenced LIKE '%{%' THEN 'wrapped' ELSE 'no_json' END AS outcome,
       count(*) AS calls, min(call_id) AS example_call_id, calls / sum(calls) OVER (PARTITION BY model) AS share
FROM (SELECT DISTINCT * FROM model_replies) LEFT JOIN answers USING (call_id, model)
GROUP BY model, outcome
