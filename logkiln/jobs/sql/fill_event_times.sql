SELECT id, coalesce(previous.event_time, following.event_time, ingested_at) AS event_time,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN previous IS NOT NULL THEN 'previous'
            WHEN following IS NOT NULL THEN 'next' ELSE 'ingested' END AS basis,
       coalesce(previous.id, following.id) AS from_id
FROM (
    SELECT id, ingested_at, own,
           last_value(own IGNORE NULLS) OVER (PARTITION BY source, ingested_at ORDER BY id) AS previous,
           last_value(own IGNORE NULLS) OVER (PARTITION BY source, ingested_at ORDER BY id DESC) AS following
    FROM (SELECT *, if(event_time IS NULL, NULL, {'id': id, 'event_time': event_time}) AS own FROM first_parses)
)
