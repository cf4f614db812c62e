WITH @checked_uploads
SELECT upload_id, file_name, verdict,
       CASE WHEN verdict NOT IN ('malformed', 'missing_columns') THEN n_records END AS n_records,
       CASE WHEN verdict NOT IN ('malformed', 'missing_columns') THEN n_essays END AS n_essays
FROM checked_uploads
