WITH @corpus_scores
SELECT pos, row_number() OVER (ORDER BY essay_id, pos) AS out_pos, essay_id, discourse_id,
       CASE WHEN essay_text IS NULL THEN 'no_essay' WHEN discourse_text IS NULL THEN 'no_text' ELSE 'scored' END
           AS status,
       ineffective, adequate, effective
FROM discourses LEFT JOIN essays USING (essay_id) LEFT JOIN first_fold ON item = pos
WHERE essay_id IS NOT NULL
