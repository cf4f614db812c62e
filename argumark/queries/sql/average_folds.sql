WITH @corpus_scores
SELECT item AS pos, avg(ineffective) AS ineffective, avg(adequate) AS adequate, avg(effective) AS effective,
       min(effective) AS least_effective, max(effective) AS most_effective
FROM fold_scores
GROUP BY item
