WITH @essays
SELECT pos, essay_id, essay_text IS NOT NULL AS has_essay, discourse_text || ' [SEP] ' || essay_text AS model_text
FROM discourses LEFT JOIN essays USING (essay_id)
