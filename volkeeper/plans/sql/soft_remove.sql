SELECT backup_id, r.status AS remote_status,
       CASE WHEN r.status IS NULL THEN 'delete_row'
            WHEN r.status IN ('available', 'error', 'error_restoring') THEN 'request_delete'
            ELSE 'skip' END AS action
FROM backup_data b LEFT JOIN remote_backups r USING (backup_id)
WHERE b.created_at < TIMESTAMP '2024-03-14 12:00:00'
