SELECT type_group, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY type_group) AS share,
       avg(n_tokens) AS mean_tokens, median(n_tokens) AS median_tokens
FROM (
    SELECT @type_group AS type_group,
           CASE WHEN list_contains(@classes, discourse_effectiveness) THEN discourse_effectiveness ELSE 'Other' END
               AS label,
           len(regexp_extract_all(discourse_text, @token)) AS n_tokens
    FROM rated_discourses
)
GROUP BY type_group, label
