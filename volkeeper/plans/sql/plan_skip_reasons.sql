WITH attached AS (
    SELECT volume_id, count(DISTINCT instance_id) AS servers, bool_or(opted_in) AS wanted,
           bool_or(opted_in AND project_id IN $listed_projects) AS reachable
    FROM $attachments WHERE volume_id IS NOT NULL GROUP BY volume_id
), backed_up AS (
    SELECT volume_id, max(created_at) AS last_backup_at FROM backup_data GROUP BY volume_id
)
SELECT volume_id,
       CASE WHEN servers IS NULL THEN 'unattached'
            WHEN NOT wanted THEN 'not_opted_in'
            WHEN NOT reachable THEN 'project_unlisted'
            WHEN status IS NULL THEN 'volume_missing'
            WHEN last_backup_at > TIMESTAMP '2024-03-31 11:30:00' THEN 'recent_backup'
            WHEN volume_id IN (SELECT q.volume_id FROM queue_data q WHERE backup_status IN (0, 1))
                THEN 'open_task'
            WHEN status NOT IN ('available', 'in-use') THEN 'bad_status'
            ELSE 'planned' END AS verdict,
       coalesce(servers, 0) AS servers, last_backup_at
FROM attached FULL JOIN cloud_volumes USING (volume_id) LEFT JOIN backed_up USING (volume_id)
