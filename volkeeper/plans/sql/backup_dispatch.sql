WITH planned AS (
    SELECT *, CASE WHEN volume_id IS NOT NULL AND id > min(id) OVER (PARTITION BY volume_id)
                       THEN 'wait'
                   WHEN backup_id = 'NULL' AND project_id IN $listed_projects THEN 'create'
                   ELSE 'drop' END AS action
    FROM queue_data WHERE backup_status = 0
)
SELECT id, project_id, volume_id, action,
       CASE action WHEN 'wait' THEN 0 WHEN 'create' THEN 4 END AS next_status,
       CASE WHEN action = 'create'
            THEN left(concat(instance_name, '_', volume_name, '_1711886400'), 255)
       END AS backup_name,
       CASE WHEN action = 'create' THEN coalesce(incremental, false) END AS incremental
FROM planned
