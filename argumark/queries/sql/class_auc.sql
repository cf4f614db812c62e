WITH @predictions,
ranked AS (
    SELECT model, class_name, label = class_name AS positive,
           rank() OVER (PARTITION BY model, class_name ORDER BY round(score, 9))
               + (count(*) OVER (PARTITION BY model, class_name, round(score, 9)) - 1) / 2 AS middle_rank
    FROM class_scores
)
SELECT model, class_name, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       (sum(middle_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
           AS auc
FROM ranked
GROUP BY model, class_name
