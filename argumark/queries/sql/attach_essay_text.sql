WITH @essays
SELECT pos, discourse_id, essay_id, discourse_text, discourse_type, essay_text
FROM discourses LEFT JOIN essays USING (essay_id)
