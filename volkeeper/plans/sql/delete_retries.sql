SELECT backup_id, count(*) AS attempts,
       count(*) FILTER (contains(error, 'Incremental backups exist for this backup')) AS blocked,
       count(error) - blocked AS other_errors, min(ts) AS first_at, max(ts) AS last_at,
       CASE WHEN backup_id NOT IN (SELECT r.backup_id FROM remote_backups r) THEN 'gone'
            WHEN last(error ORDER BY ts, event_id) IS NULL THEN 'accepted'
            ELSE 'refused' END AS state
FROM (SELECT DISTINCT * FROM backup_calls)
WHERE kind = 'delete' AND backup_id IS NOT NULL GROUP BY backup_id
