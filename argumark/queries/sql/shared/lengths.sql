@scorable,
lengths AS (
    SELECT type_group,
           len(regexp_extract_all(discourse_text, @token)) AS d,
           len(regexp_extract_all(essay_text, @token)) AS e,
           len(regexp_extract_all(model_text, @token)) AS t
    FROM scorable
)
