WITH @entries, @checked_uploads,
writes AS (
    SELECT essay_id, essay_text, 'submission' AS origin, submission_id AS origin_id, received_at FROM typed_essays
    UNION ALL
    SELECT essay_id, essay_text, 'upload', upload_id, received_at FROM upload_essays
)
SELECT *, count(*) OVER (PARTITION BY essay_id) AS n_writes
FROM writes
QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC, origin = 'upload' DESC, origin_id DESC) = 1
