WITH @stored_results, @corpus_scores
SELECT pos, essay_id, discourse_id, CASE WHEN written_at IS NULL THEN 'new' ELSE 'changed' END AS reason,
       ineffective, adequate, effective
FROM scorable JOIN first_fold ON item = pos LEFT JOIN (SELECT * FROM essay_results WHERE is_current) USING (essay_id)
WHERE written_at IS NULL OR modified_at > written_at
