WITH @predictions,
cells AS (
    SELECT *, unnest(@classes) AS predicted
    FROM (SELECT *, unnest(@classes) AS label FROM (SELECT unnest(['fold_0', 'ensemble']) AS model))
)
SELECT model, label, predicted, count(pos) AS n_rows,
       count(pos) / nullif(sum(count(pos)) OVER (PARTITION BY model, label), 0) AS share_of_label,
       count(pos) / nullif(sum(count(pos)) OVER (PARTITION BY model, predicted), 0) AS share_of_predicted
FROM cells LEFT JOIN predictions USING (model, label, predicted)
GROUP BY model, label, predicted
