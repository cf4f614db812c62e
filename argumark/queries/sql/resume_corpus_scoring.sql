WITH @stored_results, @corpus_scores
SELECT d.pos, d.essay_id, d.discourse_id,
       CASE WHEN old.pos IS NOT NULL THEN 'reused' WHEN item IS NOT NULL THEN 'scored' ELSE 'unscorable' END AS status,
       coalesce(old.ineffective, new.ineffective) AS ineffective,
       coalesce(old.adequate, new.adequate) AS adequate,
       coalesce(old.effective, new.effective) AS effective
FROM essay_rows d LEFT JOIN stored old ON old.pos = d.pos AND is_current LEFT JOIN first_fold new ON item = d.pos
