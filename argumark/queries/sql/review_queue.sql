WITH @corpus_scores, @ensemble,
candidates AS (
    SELECT type_group, pos, essay_id, top_class, list_sort([ineffective, adequate, effective], 'DESC') AS ranked,
           round(ranked[1] - ranked[2], 9) AS margin
    FROM scorable JOIN ensemble ON item = pos
    QUALIFY row_number() OVER (PARTITION BY type_group, essay_id ORDER BY margin, pos) = 1
)
SELECT type_group, (row_number() OVER (PARTITION BY type_group ORDER BY margin, pos))::INT AS queue_rank,
       pos, essay_id, top_class, ranked[1] AS top_score, ranked[2] AS second_score
FROM candidates
QUALIFY queue_rank <= 50
