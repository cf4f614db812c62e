assembled AS (
    SELECT essay_id, count(*) AS n_texts,
           string_agg(discourse_text, chr(10) ORDER BY pos) AS text_separated,
           string_agg(discourse_text || chr(10), '' ORDER BY pos) AS text_terminated
    FROM discourses
    WHERE essay_id IS NOT NULL AND discourse_text IS NOT NULL
    GROUP BY essay_id
)
