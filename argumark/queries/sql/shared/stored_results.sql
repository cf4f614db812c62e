csv_files AS (SELECT write_id AS file_id, content FROM result_files),
@csv,
checked_files AS (
    SELECT *, CASE WHEN ends_with(file_name, '_sample.csv') THEN file_name[:-12] END AS essay_id
    FROM result_files JOIN csv_shapes ON file_id = write_id
),
essay_results AS (
    SELECT essay_id, run_id, write_id, written_at, n_records,
           row_number() OVER (PARTITION BY essay_id ORDER BY written_at DESC, write_id DESC) = 1 AS is_current,
           row_number() OVER (PARTITION BY essay_id, run_id ORDER BY written_at DESC, write_id DESC) = 1
               AS is_last_of_run
    FROM checked_files
    WHERE essay_id IS NOT NULL AND bad_record_no IS NULL
),
result_records AS (
    SELECT file_id AS write_id, record_no,
           max(value) FILTER (name = 'discourse_id') AS discourse_id,
           max(number) FILTER (name = 'Ineffective' AND isfinite(number)) AS ineffective,
           max(number) FILTER (name = 'Adequate' AND isfinite(number)) AS adequate,
           max(number) FILTER (name = 'Effective' AND isfinite(number)) AS effective,
           count(*) FILTER (list_contains(@classes, name) AND number BETWEEN 0 AND 1) = 3 AS complete
    FROM (
        SELECT *, CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN try_cast(value AS DOUBLE) END AS number
        FROM csv_fields
    )
    GROUP BY file_id, record_no
),
essay_rows AS (
    SELECT pos, essay_id, discourse_id, row_number() OVER (PARTITION BY essay_id ORDER BY pos) AS record_no
    FROM discourses
    WHERE essay_id IS NOT NULL
),
essay_sizes AS (SELECT essay_id, count(*) AS n_rows FROM essay_rows GROUP BY essay_id),
stored AS (
    SELECT *
    FROM essay_results JOIN result_records USING (write_id) JOIN essay_rows USING (essay_id, record_no, discourse_id)
    WHERE complete
)
