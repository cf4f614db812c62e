WITH @entry_scores
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, @type_group AS type_group,
       count(*) AS n_entries, count(DISTINCT submission_id) AS n_submissions,
       count(*) FILTER (top_class = 'Ineffective') AS n_ineffective, avg(effective) AS mean_effective
FROM entry_scores
GROUP BY hour_start, type_group
