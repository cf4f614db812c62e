SELECT essay_id, row_number() OVER (PARTITION BY essay_id ORDER BY pos) AS row_no,
       count(*) OVER (PARTITION BY essay_id) AS chunk_rows, pos, discourse_id, discourse_text, discourse_type,
       NULL::DOUBLE AS ineffective, NULL::DOUBLE AS adequate, NULL::DOUBLE AS effective
FROM discourses
WHERE essay_id IS NOT NULL
