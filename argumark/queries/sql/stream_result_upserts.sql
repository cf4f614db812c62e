WITH @stored_results
SELECT essay_id, record_no, write_id, run_id, discourse_id, ineffective, adequate, effective
FROM essay_results JOIN result_records USING (write_id)
WHERE is_current
