WITH @corpus_scores, @ensemble,
sure AS (SELECT * FROM first_fold WHERE greatest(ineffective, adequate, effective) >= 0.6)
SELECT item AS pos, 1 AS n_models, ineffective, adequate, effective, top_class FROM sure
UNION ALL
SELECT item, 3, ineffective, adequate, effective, top_class FROM ensemble ANTI JOIN sure USING (item)
