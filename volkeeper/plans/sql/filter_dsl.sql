SELECT 'recent' AS filter_name, id, created_at FROM backup_data
WHERE created_at > TIMESTAMP '2024-03-31 11:30:00'
UNION ALL SELECT 'failed', id, created_at FROM backup_data WHERE backup_completed <> 1
UNION ALL SELECT 'no_project', id, created_at FROM backup_data WHERE project_id IS NULL
UNION ALL SELECT 'open', id, created_at FROM queue_data
WHERE backup_status <= 1 AND project_id IS NOT NULL
UNION ALL SELECT 'never_started', id, created_at FROM queue_data
WHERE backup_id = 'NULL' AND backup_status >= 3
UNION ALL SELECT 'old', id, created_at FROM report_timestamp
WHERE created_at < TIMESTAMP '2024-03-21 12:00:00'
UNION ALL SELECT 'all', id, created_at FROM report_timestamp
