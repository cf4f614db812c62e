combined AS (
    SELECT row_number() OVER (ORDER BY origin, pos) AS out_pos, pos AS origin_pos, * EXCLUDE (pos)
    FROM (
        SELECT 'rated' AS origin, * FROM rated_discourses
        UNION ALL BY NAME
        SELECT 'unrated' AS origin, * FROM discourses
    )
)
