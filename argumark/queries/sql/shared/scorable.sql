@essays,
scorable AS (
    SELECT *, @type_group AS type_group, discourse_text || ' [SEP] ' || essay_text AS model_text
    FROM discourses JOIN essays USING (essay_id)
    WHERE discourse_text IS NOT NULL
)
