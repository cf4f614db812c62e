WITH ratings AS (
    SELECT pos, essay_id, discourse_text, @type_group AS type_group, discourse_effectiveness AS label
    FROM rated_discourses
    WHERE list_contains(@classes, discourse_effectiveness)
),
passages AS (
    SELECT type_group, avg((a.label = b.label)::INT) AS agreement
    FROM ratings a JOIN ratings b USING (type_group, essay_id, discourse_text)
    WHERE a.pos < b.pos
    GROUP BY type_group, essay_id, discourse_text
)
SELECT type_group, count(*) AS n_passages, count(*) FILTER (agreement < 1) AS n_disputed, avg(agreement) AS agreement
FROM (SELECT unnest([type_group, 'All']) AS type_group, agreement FROM passages)
GROUP BY type_group
