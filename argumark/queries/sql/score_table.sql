WITH @corpus_scores
SELECT coalesce(d.pos, t.pos) AS pos, t.discourse_id, s.ineffective, s.adequate, s.effective, remark,
       d.pos IS NOT NULL AND t.pos IS NOT NULL AND d.discourse_id IS NOT DISTINCT FROM t.discourse_id AS id_matches,
       CASE WHEN d.pos IS NULL THEN 'no_discourse'
            WHEN t.pos IS NULL THEN 'no_template'
            WHEN essay_text IS NULL THEN 'no_essay'
            WHEN discourse_text IS NULL THEN 'no_text'
            ELSE 'scored' END AS status
FROM discourses d
LEFT JOIN essays USING (essay_id)
FULL JOIN template_rows t ON t.pos = d.pos
LEFT JOIN first_fold s ON item = t.pos
