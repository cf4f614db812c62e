@rated,
model_texts AS (SELECT pos AS item, model_text FROM rated),
@scores,
@ensemble,
predictions AS (
    SELECT *, @top_class AS predicted, [ineffective, adequate, effective][list_position(@classes, label)] AS label_score
    FROM (
        SELECT 'fold_' || fold AS model, item AS pos, ineffective, adequate, effective FROM fold_scores
        UNION ALL
        SELECT 'ensemble', item, ineffective, adequate, effective FROM ensemble
    )
    JOIN rated USING (pos)
),
class_scores AS (
    SELECT model, label, unnest(@classes) AS class_name, unnest([ineffective, adequate, effective]) AS score
    FROM predictions
)
