WITH @predictions
SELECT model, class_name, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS n_rows,
       avg(score) AS mean_score, avg((label = class_name)::INT) AS observed_share
FROM class_scores
WHERE model IN ('fold_0', 'ensemble')
GROUP BY model, class_name, bin_no
