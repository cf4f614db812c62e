WITH @corpus_scores
SELECT pos, type_group, effective,
       rank() OVER (PARTITION BY type_group ORDER BY round(effective, 9) DESC) AS score_rank,
       (rank() OVER (PARTITION BY type_group ORDER BY round(effective, 9)) - 1)
           / count(*) OVER (PARTITION BY type_group) AS share_below
FROM scorable JOIN first_fold ON item = pos
