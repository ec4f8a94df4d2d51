SELECT project_id, resource, quota.limit AS quota_limit, quota.in_use, quota.reserved,
       (CAST(quota.in_use AS DOUBLE) + quota.reserved) / nullif(quota.limit, 0) AS quota_usage,
       CASE WHEN quota_usage > 0.8 THEN 'RED' WHEN quota_usage > 0.5 THEN 'YELLOW'
            WHEN quota_usage IS NULL THEN 'GREY' ELSE 'GREEN' END AS quota_color
FROM (SELECT project_id, 'backup_gigabytes' AS resource, backup_gigabytes AS quota
      FROM cloud_projects
      UNION ALL
      SELECT project_id, 'backups', backups FROM cloud_projects)
