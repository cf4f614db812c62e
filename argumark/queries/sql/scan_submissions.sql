WITH @entries
SELECT submission_id, entry_no, received_at, client_id AS discourse_id, essay_id, discourse_text, discourse_type
FROM entries
