WITH @checked_uploads
SELECT upload_id, coalesce(discourse_type, '<null>') AS bad_type,
       row_number() OVER (PARTITION BY upload_id ORDER BY min(record_no)) AS seen_order,
       min(record_no) AS first_record_no, count(*) AS n_records
FROM upload_records JOIN checked_uploads USING (upload_id)
WHERE verdict = 'invalid_types' AND @type_group = 'Other'
GROUP BY upload_id, bad_type
