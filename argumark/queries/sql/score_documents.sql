WITH model_texts AS (
    SELECT doc_id || ':' || line_no AS item, doc_id, line_no, line || ' [SEP] ' || text AS model_text
    FROM (
        SELECT doc_id, text, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
        FROM (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents)
    )
    WHERE regexp_matches(line, @token)
),
@scores
SELECT doc_id, line_no, ineffective, adequate, effective, top_class FROM model_texts JOIN first_fold USING (item)
