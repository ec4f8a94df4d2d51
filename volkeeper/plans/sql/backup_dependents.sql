SELECT ancestor_id AS backup_id, count(*) FILTER (distance = 1) AS children, count(*) AS dependents,
       CAST(coalesce(sum(size_gb), 0) AS BIGINT) AS dependent_gb,
       count(*) FILTER (p.backup_id NOT IN (SELECT backup_id FROM backup_data)) AS unmanaged,
       max(distance) AS height
FROM $ancestry p JOIN remote_backups r USING (backup_id)
WHERE distance > 0 GROUP BY ancestor_id
