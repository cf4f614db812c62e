WITH @upload_scores
SELECT upload_id, record_no, row_number() OVER (PARTITION BY upload_id ORDER BY essay_id, record_no) AS out_pos,
       essay_id, discourse_id, ineffective, adequate, effective
FROM upload_scores
