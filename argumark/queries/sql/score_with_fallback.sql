WITH @essays, @assembled,
model_texts AS (
    SELECT pos AS item, essay_id, CASE WHEN essay_text IS NULL THEN 'assembled' ELSE 'file' END AS context_kind,
           discourse_text || ' [SEP] ' || coalesce(essay_text, text_terminated) AS model_text
    FROM discourses JOIN assembled USING (essay_id) LEFT JOIN essays USING (essay_id)
),
@scores
SELECT item AS pos, essay_id, context_kind, ineffective, adequate, effective
FROM model_texts JOIN first_fold USING (item)
