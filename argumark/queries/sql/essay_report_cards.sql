WITH @corpus_scores
SELECT essay_id, count(*) AS n_rows, count(*) FILTER (top_class = 'Ineffective') AS n_ineffective,
       avg(ineffective) AS mean_ineffective, avg(adequate) AS mean_adequate, avg(effective) AS mean_effective,
       first(pos ORDER BY round(ineffective, 9) DESC, pos) AS weakest_pos,
       first(pos ORDER BY round(effective, 9) DESC, pos) AS strongest_pos,
       coalesce(array_to_string(list_filter(@types, lambda name: NOT list_contains(list(type_group), name)), ', '), '')
           AS missing_types
FROM scorable JOIN first_fold ON item = pos
GROUP BY essay_id
