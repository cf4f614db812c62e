WITH @corpus_scores,
contributions AS (
    SELECT item, top_class, piece, sum(weight * state * share) AS contribution
    FROM states JOIN first_fold USING (item) JOIN head USING (fold, dim)
    WHERE fold = 0 AND top_class = ['Adequate', 'Effective', 'Ineffective'][class_no + 1]
    GROUP BY item, top_class, piece
)
SELECT item AS pos,
       (row_number() OVER (PARTITION BY item ORDER BY round(contribution, 9) DESC, piece))::INT AS piece_rank,
       top_class, piece, contribution
FROM contributions
QUALIFY piece_rank <= 3
