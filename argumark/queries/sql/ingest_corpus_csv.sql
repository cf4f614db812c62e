WITH csv_files AS (SELECT upload_id AS file_id, content FROM uploads),
@csv,
records AS (
    SELECT file_id, record_no, any_value(header) AS header, list(value ORDER BY field_no) AS fields,
           string_agg(cell, '' ORDER BY field_no)[:-2] AS source,
           CASE WHEN bool_or(is_open) THEN 'open_quote'
                WHEN count(*) > len(any_value(header)) THEN 'long_record'
                WHEN NOT list_has_all(any_value(header), ['discourse_id', 'essay_id', 'discourse_text'])
                    THEN 'missing_columns'
                ELSE 'loaded' END AS status
    FROM csv_values JOIN csv_headers USING (file_id)
    GROUP BY file_id, record_no
)
SELECT file_id AS upload_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS out_pos, status,
       loaded[list_position(header, 'discourse_id')] AS discourse_id,
       loaded[list_position(header, 'essay_id')] AS essay_id,
       loaded[list_position(header, 'discourse_text')] AS discourse_text,
       loaded[list_position(header, 'discourse_type')] AS discourse_type,
       CASE WHEN status <> 'loaded' THEN source END AS raw_record
FROM (SELECT *, CASE WHEN status = 'loaded' THEN fields END AS loaded FROM records)
WHERE record_no > 0 OR status = 'open_quote'
