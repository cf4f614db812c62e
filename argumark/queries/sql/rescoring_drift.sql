WITH @stored_results, @corpus_scores,
old AS (SELECT run_id, pos, effective, @top_class AS old_class FROM stored WHERE is_last_of_run)
SELECT run_id, old_class, top_class AS new_class, count(*) AS n_rows,
       avg(old.effective) AS mean_old_effective, avg(first_fold.effective) AS mean_new_effective
FROM old JOIN first_fold ON item = pos
GROUP BY run_id, old_class, top_class
