WITH @corpus_scores
SELECT row_number() OVER (ORDER BY essay_id, pos) AS row_no, nullif(discourse_id, '') AS discourse_id,
       ineffective, adequate, effective
FROM discourses LEFT JOIN first_fold ON item = pos
WHERE essay_id IS NOT NULL
