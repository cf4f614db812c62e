WITH @entry_scores,
revisions AS (
    SELECT submission_id, essay_id, received_at, list(discourse_text) AS texts, avg(effective) AS mean_effective
    FROM entry_scores
    GROUP BY submission_id, essay_id, received_at
),
compared AS (
    SELECT *, row_number() OVER in_time AS revision_no, lag(texts) OVER in_time AS earlier_texts,
           lag(mean_effective) OVER in_time AS previous_mean_effective
    FROM revisions
    WINDOW in_time AS (PARTITION BY essay_id ORDER BY received_at, submission_id)
)
SELECT submission_id, essay_id, revision_no, len(texts) AS n_entries,
       CASE WHEN revision_no > 1 THEN len(list_filter(texts, lambda text: NOT list_contains(earlier_texts, text))) END
           AS n_new_entries,
       mean_effective, previous_mean_effective
FROM compared
