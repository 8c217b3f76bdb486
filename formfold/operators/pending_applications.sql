-- Applications of the given table not yet accepted: status NULL or exactly ''.
SELECT id, submission_id, status
FROM applications
WHERE status IS NULL OR status = ''
