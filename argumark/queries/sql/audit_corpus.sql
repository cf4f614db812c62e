WITH @essays,
used AS (
    SELECT * FROM (SELECT *, false AS is_rated FROM discourses
                   UNION ALL BY NAME SELECT *, true AS is_rated FROM rated_discourses)
    WHERE essay_id IS NOT NULL
)
SELECT essay_id,
       CASE WHEN essay_text IS NULL THEN 'missing'
            WHEN count(pos) = 0 THEN 'unused'
            WHEN NOT regexp_matches(essay_text, @token) THEN 'blank'
            ELSE 'ok' END AS file_state,
       count(pos) FILTER (NOT is_rated) AS n_unrated,
       count(pos) FILTER (is_rated) AS n_rated,
       count(pos) FILTER (discourse_text IS NULL) AS n_null_text,
       count(pos) FILTER (discourse_id IS NULL) AS n_null_id,
       count(pos) FILTER (@type_group = 'Other') AS n_bad_type
FROM (SELECT * FROM used FULL JOIN essays USING (essay_id))
GROUP BY essay_id, essay_text
