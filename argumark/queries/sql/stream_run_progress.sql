WITH @stored_results,
finishes AS (
    SELECT run_id, essay_id, n_rows, to_timestamp(floor(epoch(min(written_at)) / 3600) * 3600) AS hour_start
    FROM essay_results JOIN essay_sizes USING (essay_id)
    WHERE n_records = n_rows AND write_id NOT IN (SELECT write_id FROM result_records WHERE NOT complete)
    GROUP BY run_id, essay_id, n_rows
)
SELECT run_id, hour_start, count(*) AS n_essays, sum(n_rows)::BIGINT AS n_rows,
       ((SELECT count(*) FROM essay_sizes) - sum(count(*)) OVER (PARTITION BY run_id ORDER BY hour_start))::BIGINT
           AS essays_left
FROM finishes
GROUP BY run_id, hour_start
