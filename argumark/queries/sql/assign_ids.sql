SELECT pos, discourse_id, essay_id,
       lower(to_base(row_number() OVER (ORDER BY essay_id NULLS FIRST, pos), 36, 12)) AS new_discourse_id,
       CASE WHEN essay_id IS NOT NULL THEN to_base(rank() OVER (ORDER BY essay_id NULLS FIRST), 16, 12) END
           AS new_essay_id
FROM discourses
