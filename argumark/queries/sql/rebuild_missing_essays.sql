WITH @essays, @assembled
SELECT * FROM assembled ANTI JOIN essays USING (essay_id)
