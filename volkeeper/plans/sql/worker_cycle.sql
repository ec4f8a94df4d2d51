WITH queue AS (SELECT * FROM queue_data)
SELECT q.id, q.project_id, q.volume_id, q.backup_id, q.backup_status, q.incremental,
       if(q.timed_out AND d.error IS NOT NULL,
          concat('Backup ', q.backup_id, ' deletion failed. Need delete manually: ',
                 left(d.error, 64)),
          q.reason) AS reason
FROM $worked_queue q LEFT JOIN $latest_deletes d USING (backup_id)
