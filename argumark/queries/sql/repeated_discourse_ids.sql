SELECT discourse_id, count(*) AS n_rows, count(DISTINCT essay_id) AS n_essays,
       count(DISTINCT [essay_id, discourse_text]) AS n_variants, n_variants > 1 AS conflicting,
       min(pos) AS first_pos, max(pos) AS last_pos
FROM discourses
WHERE discourse_id IS NOT NULL
GROUP BY discourse_id
HAVING count(*) > 1
