SELECT d.project_id, count(*) AS requests, count(DISTINCT backup_id) AS backups,
       count(*) FILTER (backup_id IS NULL) AS without_id,
       count(*) FILTER (backup_id IN (SELECT backup_id FROM backup_data)) AS denied,
       count(*) FILTER (r.project_id <> d.project_id) AS for_other_projects
FROM (SELECT DISTINCT * FROM delete_requests) d LEFT JOIN remote_backups r USING (backup_id)
GROUP BY d.project_id
