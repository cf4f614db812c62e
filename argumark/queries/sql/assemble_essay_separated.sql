WITH @assembled
SELECT essay_id, n_texts, text_separated FROM assembled
