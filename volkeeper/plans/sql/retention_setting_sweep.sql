WITH tried AS (
    SELECT b.*, r.cutoff, unnest(['1w', '2w3d', '1mon', '1y']) AS default_retention,
           unnest([7, 17, 31, 366]) AS default_days
    FROM backup_data b LEFT JOIN $instance_retention r USING (instance_id)
), aged AS (
    SELECT *, created_at < coalesce(cutoff, TIMESTAMP '2024-03-31 12:00:00' - to_days(default_days))
              AS is_expired
    FROM tried
)
SELECT default_retention, project_id, count(*) AS backups, count(*) FILTER (is_expired) AS expired,
       count(DISTINCT volume_id) FILTER (backup_completed = 1)
       - count(DISTINCT volume_id) FILTER (backup_completed = 1 AND NOT is_expired)
           AS volumes_left_bare
FROM aged GROUP BY default_retention, project_id
