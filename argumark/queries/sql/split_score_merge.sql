WITH @corpus_scores
SELECT essay_id,
       row_number() OVER (PARTITION BY essay_id ORDER BY pos) AS record_no,
       row_number() OVER (ORDER BY essay_id, pos) AS out_pos,
       nullif(discourse_id, '') AS discourse_id,
       ineffective, adequate, effective
FROM discourses LEFT JOIN first_fold ON item = pos
WHERE essay_id IS NOT NULL
