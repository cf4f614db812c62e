SELECT essay_id, (sum(count(*)) OVER (ORDER BY essay_id) - count(*) + 1)::BIGINT AS chunk_start, count(*) AS chunk_rows
FROM discourses
WHERE essay_id IS NOT NULL
GROUP BY essay_id
