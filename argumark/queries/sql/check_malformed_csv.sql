WITH @checked_uploads
SELECT upload_id, bad_record_no IS NULL AS well_formed,
       CASE WHEN bad_record_no = open_record_no THEN 'open_quote' WHEN NOT well_formed THEN 'long_record' END
           AS problem,
       bad_record_no, CASE WHEN well_formed THEN n_records END AS n_records
FROM checked_uploads
