-- From model_texts(item, model_text) to the tokens that the model reads.
model_inputs AS (
    SELECT item, regexp_extract_all(model_text, @token)[1:510] AS tokens
    FROM model_texts
    WHERE model_text IS NOT NULL
)
