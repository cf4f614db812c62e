SELECT essay_id, count(*) AS n_rows, min(pos) AS first_pos, max(pos) AS last_pos
FROM discourses
WHERE essay_id IS NOT NULL
GROUP BY essay_id
