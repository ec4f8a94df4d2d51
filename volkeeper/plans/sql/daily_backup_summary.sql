WITH sized AS (
    SELECT b.*, CAST(b.created_at AS DATE) AS day, r.size_gb
    FROM backup_data b LEFT JOIN remote_backups r USING (backup_id)
)
SELECT CASE WHEN grouping(project_id) = 0 THEN if(grouping(day) = 0, 'project_day', 'project')
            ELSE if(grouping(day) = 0, 'day', 'fleet') END AS level,
       project_id, day, count(*) AS backups, count(*) FILTER (backup_completed = 1) AS completed,
       count(*) FILTER (incremental) AS incrementals, count(DISTINCT volume_id) AS volumes,
       CAST(coalesce(sum(size_gb), 0) AS BIGINT) AS stored_gb, completed / backups AS success_rate
FROM sized GROUP BY CUBE (project_id, day) HAVING count(*) > 0
