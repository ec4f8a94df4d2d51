WITH running AS (
    SELECT q.*,
           CASE WHEN q.backup_id = 'NULL' THEN 'prefailed'
                WHEN (q.project_id IN $listed_projects) IS NOT TRUE OR r.status IS NULL
                    THEN 'removed'
                WHEN r.status = 'error' THEN 'failed'
                WHEN r.status = 'creating' THEN 'running'
                ELSE 'completed' END AS outcome
    FROM queue_data q LEFT JOIN remote_backups r USING (backup_id)
    WHERE q.backup_status = 1
)
SELECT id, backup_id, outcome,
       CASE outcome WHEN 'removed' THEN NULL WHEN 'running' THEN 1
                    WHEN 'completed' THEN 2 ELSE 3 END AS backup_status,
       CASE outcome
           WHEN 'prefailed'
               THEN concat('The backup creation for the volume ', volume_id, ' was prefailed.')
           WHEN 'failed'
               THEN concat('The status of backup for the volume ', volume_id, ' is error.')
           ELSE reason END AS reason,
       CASE WHEN outcome = 'completed' THEN TIMESTAMP '2024-03-31 12:00:00'
            WHEN outcome = 'failed' AND NOT EXISTS (
                     SELECT 1 FROM $latest_deletes d
                     WHERE d.backup_id = running.backup_id AND d.error IS NOT NULL)
                THEN TIMESTAMP '2024-03-31 12:00:00' - INTERVAL 315360000 SECOND
            END AS history_created_at
FROM running
