-- From csv_files(file_id, content) to csv_fields, one row per value, and csv_shapes, one row per file.
-- A cell is a field with the comma or line end after it; line 0 is the header.
csv_cells AS (
    SELECT file_id, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', '') || chr(10),
            '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?[,\r\n]|"(?:[^"]|"")*$'
        ) AS cells
        FROM csv_files
    )
),
csv_lines AS (
    SELECT *, count(*) FILTER (NOT ends_with(cell, ',')) OVER (
        PARTITION BY file_id ORDER BY cell_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line
    FROM csv_cells
),
csv_values AS (
    SELECT file_id, cell,
           dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
           row_number() OVER (PARTITION BY file_id, line ORDER BY cell_no) AS field_no,
           regexp_full_match(cell, '"(?:[^"]|"")*') AS is_open,
           nullif(replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                  || regexp_replace(cell[:-2], '^"(?:[^"]|"")*"', ''), '') AS value
    FROM (SELECT * FROM csv_lines QUALIFY sum(length(cell)) OVER (PARTITION BY file_id, line) > 1)
),
csv_headers AS (
    SELECT file_id, list(value ORDER BY field_no) AS header FROM csv_values WHERE record_no = 0 GROUP BY file_id
),
csv_shapes AS (
    SELECT file_id,
           coalesce(any_value(header), []) AS header,
           coalesce(max(record_no), 0) AS n_records,
           min(record_no) FILTER (is_open) AS open_record_no,
           min(record_no) FILTER (is_open OR field_no > len(header)) AS bad_record_no
    FROM csv_files LEFT JOIN csv_values USING (file_id) LEFT JOIN csv_headers USING (file_id)
    GROUP BY file_id
),
csv_fields AS (
    SELECT file_id, record_no, value,
           CASE WHEN list_position(header, header[field_no]) = field_no THEN header[field_no] END AS name
    FROM csv_values JOIN csv_shapes USING (file_id)
    WHERE record_no > 0 AND bad_record_no IS NULL
)
