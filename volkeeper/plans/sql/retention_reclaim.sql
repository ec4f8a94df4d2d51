WITH sums AS (
    SELECT p.project_id, any_value(p.backup_gigabytes) AS quota,
           CAST(coalesce(sum(size_gb), 0) AS BIGINT) AS held_gb,
           CAST(coalesce(sum(size_gb) FILTER (expired AND NOT pinned), 0) AS BIGINT) AS freed_gb,
           CAST(coalesce(sum(size_gb) FILTER (expired AND pinned), 0) AS BIGINT) AS pinned_gb
    FROM cloud_projects p LEFT JOIN $pinned_history USING (project_id)
    LEFT JOIN remote_backups USING (backup_id)
    GROUP BY p.project_id
)
SELECT project_id, held_gb, freed_gb, pinned_gb,
       CASE WHEN quota.limit > 0 AND quota.in_use IS NOT NULL AND quota.reserved IS NOT NULL
            THEN greatest((CAST(quota.in_use AS DOUBLE) + quota.reserved - freed_gb) / quota.limit, 0)
       END AS usage_after
FROM sums
