SELECT backup_id, project_id, volume_id, instance_id, backup_completed, incremental, created_at,
       false AS is_new
FROM backup_data
UNION ALL
SELECT q.backup_id, q.project_id, q.volume_id, q.instance_id,
       if(r.status IN ('error', 'creating'), 0, 1) AS completed, q.incremental,
       TIMESTAMP '2024-03-31 12:00:00' - to_seconds(315360000 * (1 - completed)), true
FROM queue_data q JOIN remote_backups r USING (backup_id)
LEFT JOIN $latest_deletes d USING (backup_id)
WHERE q.backup_status = 1 AND q.project_id IN $listed_projects AND q.backup_id <> 'NULL'
  AND q.backup_id NOT IN (SELECT backup_id FROM backup_data)
  AND (r.status NOT IN ('error', 'creating') OR d.error IS NULL)
QUALIFY row_number() OVER (PARTITION BY q.backup_id ORDER BY q.id) = 1
