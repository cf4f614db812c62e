WITH @stored_results
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY essay_id, record_no) AS out_pos,
       essay_id, record_no, discourse_id, ineffective, adequate, effective
FROM essay_results JOIN result_records USING (write_id)
WHERE is_last_of_run
