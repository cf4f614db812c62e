WITH @entries,
pauses AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_time > 1800000000 AS after_pause
    FROM typed_essays
    WINDOW in_time AS (PARTITION BY essay_id ORDER BY received_at, submission_id)
),
sittings AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY essay_id ORDER BY received_at, submission_id) AS sitting
    FROM pauses
)
SELECT essay_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_submissions,
       last(submission_id ORDER BY received_at, submission_id) AS last_submission_id
FROM sittings
GROUP BY essay_id, sitting
