WITH @stored_results
SELECT t.pos, t.discourse_id, s.ineffective, s.adequate, s.effective, remark
FROM template_rows t LEFT JOIN stored s ON s.pos = t.pos AND is_current
