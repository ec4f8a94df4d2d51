WITH projects AS (
    SELECT * FROM cloud_projects
    WHERE project_id IN (SELECT project_id FROM queue_data WHERE backup_status IN (2, 3))
), addressed AS (
    SELECT project_id, 'log' AS mode, NULL AS receiver FROM projects
    UNION ALL SELECT project_id, 'list', 'ops@cloud.example, audit@cloud.example' FROM projects
    UNION ALL SELECT project_id, 'domain', project_name || '@tenants.example' FROM projects
    UNION ALL SELECT project_id, 'members', string_agg(email, ', ' ORDER BY email)
              FROM projects JOIN $member_addresses USING (project_id) GROUP BY project_id
)
SELECT project_id, mode, if(mode = 'log', 'RecordInLog', 'backups@cloud.example') AS sender,
       receiver, 'Backup result: ' || project_id AS subject
FROM addressed
