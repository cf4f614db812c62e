bodies AS (
    SELECT DISTINCT submission_id, received_at, CASE WHEN json_valid(body) THEN body END AS body FROM submissions
),
entries AS (
    SELECT submission_id, entry_no, received_at, essay_id,
           entry ->> 'discourse_id' AS client_id,
           lower(to_base(submission_id * 1048576 + entry_no, 36, 12)) AS discourse_id,
           entry ->> 'discourse' AS discourse_text,
           entry ->> 'type' AS discourse_type
    FROM (
        SELECT submission_id, received_at, body ->> 'essay_id' AS essay_id,
               generate_subscripts(json_extract(body, '$.entries[*]'), 1) AS entry_no,
               unnest(json_extract(body, '$.entries[*]')) AS entry
        FROM bodies
    )
    WHERE essay_id IS NOT NULL
    QUALIFY bool_and(discourse_text IS NOT NULL) OVER (PARTITION BY submission_id)
),
typed_essays AS (
    SELECT submission_id, received_at, essay_id, string_agg(discourse_text, chr(10) ORDER BY entry_no) AS essay_text
    FROM entries
    GROUP BY submission_id, received_at, essay_id
)
