@checked_uploads,
model_texts AS (
    SELECT upload_id || ':' || record_no AS item, discourse_text || ' [SEP] ' || essay_text AS model_text,
           upload_id, record_no, essay_id, discourse_id
    FROM accepted_records JOIN upload_essays USING (upload_id, essay_id)
),
@scores,
upload_scores AS (SELECT * FROM model_texts LEFT JOIN first_fold USING (item))
