WITH @checked_uploads
SELECT upload_id, n_essays, n_without_essay, n_essays <= 20 AS within_limit
FROM checked_uploads
WHERE verdict NOT IN ('malformed', 'missing_columns')
