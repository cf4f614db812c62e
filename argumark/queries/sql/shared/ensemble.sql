ensemble AS (
    SELECT *, @top_class AS top_class
    FROM (
        SELECT item, avg(ineffective) AS ineffective, avg(adequate) AS adequate, avg(effective) AS effective
        FROM fold_scores
        GROUP BY item
    )
)
