SELECT * FROM (
    SELECT backup_id,
           CASE WHEN b.id IS NULL THEN if(backup_id IN (SELECT q.backup_id FROM queue_data q),
                                          'unrecorded', 'unmanaged')
                WHEN r.status IS NULL THEN if(b.project_id IN $listed_projects,
                                              'gone', 'unverifiable')
                WHEN b.project_id IS DISTINCT FROM r.project_id
                  OR b.volume_id IS DISTINCT FROM r.volume_id THEN 'owner_differs'
                WHEN b.backup_completed = 1 AND starts_with(r.status, 'error') THEN 'unusable'
                WHEN b.backup_completed = 0 THEN 'failed_leftover' END AS finding,
           b.id AS history_id, r.status AS remote_status, r.size_gb
    FROM backup_data b FULL JOIN remote_backups r USING (backup_id)
) WHERE finding IS NOT NULL
