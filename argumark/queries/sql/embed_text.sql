WITH @essays,
model_texts AS (SELECT essay_id AS item, essay_text AS model_text FROM essays),
@model_inputs,
@pooled
SELECT item AS essay_id, dim::INT AS dim, pooled FROM pooled WHERE fold = 0
