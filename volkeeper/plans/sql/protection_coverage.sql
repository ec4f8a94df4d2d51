WITH wanted AS (
    SELECT DISTINCT a.project_id, volume_id, size_gb
    FROM $attachments a JOIN cloud_volumes USING (volume_id)
    WHERE opted_in AND a.project_id IN $listed_projects
), newest AS (
    SELECT b.volume_id, max(b.created_at) > TIMESTAMP '2024-03-30 12:00:00' AS is_fresh
    FROM backup_data b JOIN remote_backups r USING (backup_id)
    WHERE b.backup_completed = 1 AND r.status = 'available' GROUP BY b.volume_id
)
SELECT project_id, count(*) AS volumes, count(*) FILTER (is_fresh) AS fresh,
       count(*) FILTER (NOT is_fresh) AS stale, count(*) FILTER (is_fresh IS NULL) AS unprotected,
       CAST(coalesce(sum(size_gb) FILTER (is_fresh IS NOT TRUE), 0) AS BIGINT) AS exposed_gb,
       fresh / volumes AS coverage
FROM wanted LEFT JOIN newest USING (volume_id) GROUP BY project_id
