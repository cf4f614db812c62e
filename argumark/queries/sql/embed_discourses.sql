WITH @scorable,
model_texts AS (SELECT pos AS item, model_text FROM scorable),
@model_inputs,
@pooled
SELECT item AS pos, dim::INT AS dim, pooled FROM pooled WHERE fold = 0
