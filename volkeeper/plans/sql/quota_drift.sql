WITH counted AS (
    SELECT project_id, 'backup_gigabytes' AS resource, backup_gigabytes.in_use AS in_use,
           (SELECT CAST(coalesce(sum(size_gb), 0) AS BIGINT) FROM remote_backups r
            WHERE r.project_id = p.project_id) AS held
    FROM cloud_projects p
    UNION ALL
    SELECT project_id, 'backups', backups.in_use,
           (SELECT count(*) FROM remote_backups r WHERE r.project_id = p.project_id)
    FROM cloud_projects p
)
SELECT *, in_use - held AS drift FROM counted WHERE in_use <> held
