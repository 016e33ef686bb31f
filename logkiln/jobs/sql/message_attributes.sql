SELECT service, attribute, sum(copies)::BIGINT AS occurrences, count(*) AS distinct_values,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM (
    SELECT service, split_part(piece, '=', 1) AS attribute, regexp_replace(piece, '^[a-z_]+=', '') AS value,
           count(*) AS copies
    FROM (SELECT service, unnest(string_split(message, ' ')) AS piece FROM structured_logs)
    WHERE regexp_matches(piece, '(?s)^[a-z_]+=.') GROUP BY ALL
)
GROUP BY service, attribute
