WITH @entry_scores
SELECT submission_id, entry_no, received_at, essay_id, discourse_id, discourse_text, ineffective, adequate, effective
FROM entry_scores
