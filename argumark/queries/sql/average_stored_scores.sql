WITH @stored_results
SELECT pos, essay_id, discourse_id, count(*) AS n_runs,
       avg(ineffective) AS ineffective, avg(adequate) AS adequate, avg(effective) AS effective
FROM stored
WHERE is_last_of_run
GROUP BY pos, essay_id, discourse_id
