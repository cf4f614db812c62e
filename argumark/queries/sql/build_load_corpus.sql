WITH @combined
SELECT out_pos, origin, origin_pos, discourse_id, essay_id, discourse_text, discourse_type,
       0::BIGINT AS ineffective, 0::BIGINT AS adequate, 0::BIGINT AS effective
FROM combined
