WITH @stored_results
SELECT pos,
       essay_id, discourse_id, ineffective, adequate, effective, row_number() OVER (ORDER BY essay_id, pos) AS out_pos
FROM stored
WHERE is_current
