WITH @upload_scores
SELECT upload_id, received_at, verdict, count(effective) AS n_scored,
       avg(ineffective) AS mean_ineffective, avg(adequate) AS mean_adequate, avg(effective) AS mean_effective
FROM checked_uploads LEFT JOIN upload_scores USING (upload_id)
GROUP BY upload_id, received_at, verdict
