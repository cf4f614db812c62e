essays AS (
    SELECT file_name[:-5] AS essay_id, regexp_replace(content, '\r\n?', chr(10), 'g') AS essay_text, modified_at
    FROM essay_files
    WHERE ends_with(file_name, '.txt')
)
