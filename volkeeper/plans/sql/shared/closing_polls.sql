SELECT * FROM backup_calls WHERE kind = 'status' AND (http_status = 404 OR status <> 'creating')
