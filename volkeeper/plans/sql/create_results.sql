WITH claimed AS (
    SELECT q.*, c.backup_id AS new_backup_id, c.ts, c.error,
           CASE WHEN (q.backup_id = 'NULL' AND q.project_id IN $listed_projects) IS NOT TRUE
                    THEN 'dropped'
                WHEN c.event_id IS NULL THEN 'waiting'
                WHEN c.error IS NULL THEN 'started'
                WHEN contains(c.error, 'No backups available to do an incremental backup')
                    THEN 'retry_full'
                ELSE 'failed' END AS outcome
    FROM queue_data q LEFT JOIN $latest_creates c ON c.task_id = q.id
    WHERE q.backup_status = 4
)
SELECT id, outcome,
       CASE outcome WHEN 'waiting' THEN 4 WHEN 'started' THEN 1
                    WHEN 'retry_full' THEN 0 WHEN 'failed' THEN 3 END AS backup_status,
       if(outcome = 'started', coalesce(new_backup_id, 'NULL'), backup_id) AS backup_id,
       if(outcome = 'retry_full', false, incremental) AS incremental,
       if(outcome = 'failed',
          left(concat('Backup (name: ', instance_name, '_', volume_name, '_',
                      CAST(floor(epoch(ts)) AS BIGINT), ') creation for the volume ',
                      volume_id, ' failed. ', left(error, 64)), 255),
          reason) AS reason
FROM claimed
