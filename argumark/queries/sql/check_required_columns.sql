WITH @checked_uploads
SELECT upload_id, len(missing) = 0 AS passes, coalesce(array_to_string(missing, ', '), '') AS missing_columns,
       len(header) AS n_columns
FROM checked_uploads
WHERE verdict <> 'malformed'
