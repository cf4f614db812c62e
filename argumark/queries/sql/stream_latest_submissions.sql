WITH @entry_scores
SELECT essay_id, entry_no, submission_id, received_at, discourse_text, ineffective, adequate, effective
FROM entry_scores
QUALIFY rank() OVER (PARTITION BY essay_id ORDER BY received_at DESC, submission_id DESC) = 1
