WITH @stored_results
SELECT essay_id, run_id, write_id, record_no, discourse_id, ineffective, adequate, effective
FROM essay_results JOIN result_records USING (write_id)
WHERE is_current
