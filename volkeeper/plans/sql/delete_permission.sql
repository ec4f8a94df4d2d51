SELECT DISTINCT request_id, backup_id, if(backup_id IS NULL, 403, 200) AS http_status,
       CASE WHEN backup_id IS NULL THEN 'Error: backup_id is missing.'
            WHEN backup_id IN (SELECT backup_id FROM backup_data) THEN 'False'
            ELSE 'True' END AS body
FROM delete_requests
