@entries,
model_texts AS (
    SELECT submission_id || ':' || entry_no AS item, discourse_text || ' [SEP] ' || essay_text AS model_text, entries.*
    FROM entries JOIN typed_essays USING (submission_id)
),
@scores,
entry_scores AS (SELECT * FROM model_texts JOIN first_fold USING (item))
