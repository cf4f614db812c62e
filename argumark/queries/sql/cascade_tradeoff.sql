WITH @predictions,
choices AS (
    SELECT pos, sure_from_pct,
           CASE WHEN greatest(ineffective, adequate, effective) >= sure_from_pct / 100 THEN 'fold_0' ELSE 'ensemble' END
               AS model
    FROM (SELECT *, unnest([0, 50, 60, 70, 80, 90, 100]) AS sure_from_pct FROM predictions WHERE model = 'fold_0')
)
SELECT sure_from_pct, avg(CASE WHEN model = 'fold_0' THEN 1 ELSE 3 END) AS models_per_row,
       avg(-ln(greatest(label_score, 1e-15))) AS log_loss, avg((predicted = label)::INT) AS accuracy
FROM choices JOIN predictions USING (pos, model)
GROUP BY sure_from_pct
