csv_files AS (SELECT upload_id AS file_id, content FROM uploads),
@csv,
upload_records AS (
    SELECT file_id AS upload_id, record_no,
           max(value) FILTER (name = 'discourse_id') AS discourse_id,
           max(value) FILTER (name = 'essay_id') AS essay_id,
           max(value) FILTER (name = 'discourse_text') AS discourse_text,
           max(value) FILTER (name = 'discourse_type') AS discourse_type
    FROM csv_fields
    GROUP BY file_id, record_no
),
upload_counts AS (
    SELECT upload_id,
           count(DISTINCT essay_id) AS n_essays,
           count(record_no) FILTER (essay_id IS NULL) AS n_without_essay,
           count(record_no) FILTER (@type_group = 'Other') AS n_bad_types
    FROM uploads LEFT JOIN upload_records USING (upload_id)
    GROUP BY upload_id
),
checked_uploads AS (
    SELECT *,
           list_filter(['discourse_id', 'essay_id', 'discourse_text', 'discourse_type'],
                       lambda name: NOT list_contains(header, name)) AS missing,
           CASE WHEN bad_record_no IS NOT NULL THEN 'malformed'
                WHEN len(missing) > 0 THEN 'missing_columns'
                WHEN n_bad_types > 0 THEN 'invalid_types'
                WHEN n_essays > 20 THEN 'too_many_essays'
                ELSE 'accepted' END AS verdict
    FROM uploads JOIN upload_counts USING (upload_id) JOIN csv_shapes ON file_id = upload_id
),
accepted_records AS (
    SELECT upload_records.*, received_at
    FROM upload_records JOIN checked_uploads USING (upload_id)
    WHERE verdict = 'accepted' AND essay_id IS NOT NULL
),
upload_essays AS (
    SELECT upload_id, essay_id, received_at,
           coalesce(string_agg(discourse_text || chr(10), '' ORDER BY record_no), '') AS essay_text
    FROM accepted_records
    GROUP BY upload_id, essay_id, received_at
)
