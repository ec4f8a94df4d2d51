SELECT p.backup_id, arg_max(ancestor_id, distance) AS root_id, max(distance) AS depth,
       CAST(coalesce(sum(size_gb), 0) AS BIGINT) AS path_gb,
       CASE WHEN arg_max(parent_id IS NOT NULL, distance) THEN 'broken'
            WHEN bool_or(status <> 'available') THEN 'unavailable'
            ELSE 'restorable' END AS verdict
FROM $ancestry p JOIN remote_backups r ON r.backup_id = p.ancestor_id
GROUP BY p.backup_id
