WITH running AS (
    SELECT q.id, q.backup_id, d.error,
           CASE WHEN (q.project_id IN $listed_projects) IS NOT TRUE
                     OR q.backup_id NOT IN (SELECT backup_id FROM remote_backups) THEN 'removed'
                WHEN d.error IS NOT NULL THEN 'delete_failed'
                ELSE 'cancelled' END AS outcome
    FROM queue_data q LEFT JOIN $latest_deletes d USING (backup_id)
    WHERE q.backup_status = 1
)
SELECT id, backup_id, outcome,
       if(outcome = 'removed', NULL, 3) AS backup_status,
       CASE outcome
           WHEN 'delete_failed' THEN concat('Backup ', backup_id,
                                            ' deletion failed. Need delete manually: ',
                                            left(error, 64))
           WHEN 'cancelled' THEN concat('Cancel backup ', backup_id, ' because of timeout.')
       END AS reason,
       CASE WHEN outcome = 'cancelled'
            THEN TIMESTAMP '2024-03-31 12:00:00' - to_seconds(315360000) END AS history_created_at
FROM running
