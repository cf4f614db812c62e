WITH @essays
SELECT essay_id, essay_text, length(essay_text) AS n_chars, modified_at FROM essays
