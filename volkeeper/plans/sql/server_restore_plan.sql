WITH pairs AS (
    SELECT DISTINCT instance_id, volume_id FROM $attachments WHERE volume_id IS NOT NULL
), candidates AS (
    SELECT instance_id, volume_id, created_at, backup_id, path_gb
    FROM $restore_chain JOIN remote_backups USING (backup_id) JOIN pairs USING (volume_id)
    WHERE verdict = 'restorable'
      AND backup_id IN (SELECT backup_id FROM backup_data WHERE backup_completed = 1)
), covered AS (
    SELECT t.instance_id, t.created_at, count(DISTINCT c.volume_id) AS volumes
    FROM candidates t JOIN candidates c ON c.instance_id = t.instance_id
     AND c.created_at BETWEEN t.created_at - INTERVAL 1800 SECONDS AND t.created_at
    GROUP BY ALL
), points AS (
    SELECT instance_id, max(created_at) AS restore_at
    FROM covered
    JOIN (SELECT instance_id, count(*) AS volumes FROM pairs GROUP BY ALL)
        USING (instance_id, volumes)
    GROUP BY ALL
)
SELECT instance_id, volume_id, restore_at,
       last(backup_id ORDER BY created_at, backup_id) FILTER (created_at <= restore_at)
           AS backup_id,
       last(path_gb ORDER BY created_at, backup_id) FILTER (created_at <= restore_at) AS path_gb,
       max(created_at) AS newest_at
FROM pairs LEFT JOIN points USING (instance_id) LEFT JOIN candidates USING (instance_id, volume_id)
GROUP BY ALL
