WITH @stored_results,
faults AS (
    SELECT write_id,
           bool_or(r.discourse_id IS DISTINCT FROM e.discourse_id) AS wrong_ids,
           bool_or(NOT complete) AS incomplete,
           bool_or(abs(ineffective + adequate + effective - 1) > 0.001) AS bad_sum
    FROM essay_results JOIN result_records r USING (write_id) JOIN essay_rows e USING (essay_id, record_no)
    GROUP BY write_id
)
SELECT write_id, run_id, file_name,
       CASE WHEN essay_id IS NULL THEN 'other_name'
            WHEN bad_record_no IS NOT NULL THEN 'malformed'
            WHEN NOT list_has_all(header, ['discourse_id'] || @classes) THEN 'missing_columns'
            WHEN n_rows IS NULL THEN 'unknown_essay'
            WHEN n_rows <> n_records THEN 'wrong_length'
            WHEN wrong_ids THEN 'wrong_ids'
            WHEN incomplete THEN 'incomplete'
            WHEN bad_sum THEN 'bad_sum'
            ELSE 'ok' END AS verdict,
       CASE WHEN essay_id IS NOT NULL AND bad_record_no IS NULL THEN n_records END AS n_records
FROM checked_files LEFT JOIN essay_sizes USING (essay_id) LEFT JOIN faults USING (write_id)
