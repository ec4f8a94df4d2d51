WITH queue AS (
    SELECT * FROM queue_data UNION ALL BY NAME SELECT * FROM $backup_plan
)
SELECT id AS old_id, volume_id, project_id, backup_id, backup_status, incremental
FROM $worked_queue
WHERE (backup_status IN (2, 3)
       AND project_id IN $listed_projects
       AND project_id IN (SELECT project_id FROM $opted_in_servers)
       AND project_id IN (SELECT project_id FROM $member_addresses)
       AND NOT EXISTS (SELECT 1 FROM report_timestamp
                       WHERE created_at > TIMESTAMP '2024-03-30 12:00:00')) IS NOT TRUE
