@scorable,
model_texts AS (SELECT pos AS item, model_text FROM scorable),
@scores
