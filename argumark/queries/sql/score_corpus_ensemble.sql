WITH @corpus_scores, @ensemble
SELECT d.pos, row_number() OVER (ORDER BY d.pos) AS out_pos,
       CASE WHEN t.pos IS NULL THEN d.discourse_id ELSE t.discourse_id END AS discourse_id,
       s.ineffective, s.adequate, s.effective, remark, t.pos IS NOT NULL AS in_template,
       CASE WHEN essay_text IS NULL THEN 'no_essay' WHEN discourse_text IS NULL THEN 'no_text' ELSE 'scored' END
           AS status
FROM discourses d
LEFT JOIN essays USING (essay_id)
LEFT JOIN ensemble s ON item = d.pos
LEFT JOIN template_rows t ON t.pos = d.pos
