SELECT q.id, backup_id, q.project_id, q.volume_id,
       (q.project_id IN $listed_projects) IS TRUE AS listed, r.status AS remote_status
FROM queue_data q LEFT JOIN remote_backups r USING (backup_id)
WHERE q.backup_status = 1
