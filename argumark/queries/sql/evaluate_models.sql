WITH @predictions
SELECT model, coalesce(type_group, 'All') AS type_group, count(*) AS n_rows,
       avg(-ln(greatest(label_score, 1e-15))) AS log_loss, avg((predicted = label)::INT) AS accuracy
FROM predictions
GROUP BY GROUPING SETS ((model, predictions.type_group), (model))
