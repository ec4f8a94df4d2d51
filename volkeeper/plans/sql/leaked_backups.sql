WITH made AS (
    SELECT c.backup_id, min(c.task_id) AS task_id
    FROM backup_calls c
    LEFT JOIN queue_data q
        ON q.id = c.task_id AND q.backup_status IN (0, 1, 4) AND q.backup_id = 'NULL'
    WHERE c.kind = 'create'
    GROUP BY c.backup_id HAVING count(q.id) = 0
)
SELECT backup_id, task_id, project_id, volume_id, status, size_gb, created_at
FROM made JOIN remote_backups USING (backup_id)
WHERE backup_id NOT IN (SELECT backup_id FROM backup_data)
  AND backup_id NOT IN (SELECT backup_id FROM queue_data WHERE backup_status IN (0, 1, 4))
