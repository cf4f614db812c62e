WITH @stored_results
SELECT write_id, file_name, record_no, discourse_id, ineffective, adequate, effective
FROM result_records JOIN result_files USING (write_id)
