WITH tasks AS (SELECT * FROM queue_data WHERE project_id IN $listed_projects)
SELECT 'create' AS kind, volume_id AS target_id, min(id) AS task_id,
       arg_min(project_id, id) AS project_id
FROM tasks q
WHERE backup_status IN (0, 4) AND backup_id = 'NULL' AND volume_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM backup_calls c WHERE c.kind = 'create' AND c.task_id = q.id)
GROUP BY volume_id
UNION ALL
SELECT 'delete', backup_id, min(id), arg_min(project_id, id)
FROM tasks
WHERE backup_status = 1
  AND backup_id IN (SELECT backup_id FROM remote_backups WHERE status IN ('error', 'creating'))
GROUP BY backup_id
