WITH RECURSIVE templates AS (
    SELECT template, string_split(template, ' ') AS words, count(*) AS row_count
    FROM silver WHERE timestamp IS NOT NULL AND message IS NOT NULL GROUP BY template
), blanked AS (
    SELECT template, place, words[:place - 1] || words[place + 1:] AS other_words
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM templates WHERE len(words) >= 4)
), links AS (
    SELECT one.template, other.template AS neighbour FROM blanked AS one JOIN blanked AS other USING (place, other_words)
), lowest(template, family) USING KEY (template) AS (
    SELECT template, template FROM templates
    UNION ALL
    SELECT neighbour, min(lowest.family)
    FROM lowest JOIN links USING (template) JOIN recurring.lowest AS known ON known.template = neighbour
    WHERE lowest.family < known.family GROUP BY neighbour
)
SELECT template, family, count(*) OVER kin AS family_templates, (sum(row_count) OVER kin)::BIGINT AS family_rows
FROM templates JOIN lowest USING (template)
WINDOW kin AS (PARTITION BY family)
