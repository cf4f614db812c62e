WITH @entries
SELECT submission_id, entry_no, discourse_id, essay_id, discourse_text, discourse_type FROM entries
