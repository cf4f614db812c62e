@essays,
rated AS (
    SELECT *, discourse_effectiveness AS label, @type_group AS type_group,
           discourse_text || ' [SEP] ' || essay_text AS model_text
    FROM rated_discourses JOIN essays USING (essay_id)
    WHERE discourse_text IS NOT NULL AND list_contains(@classes, discourse_effectiveness)
)
