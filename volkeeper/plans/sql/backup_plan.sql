SELECT a.volume_id, 'NULL' AS backup_id, a.project_id, a.instance_id,
       if(v.status IN ('available', 'in-use'), 0, 3) AS backup_status,
       left(a.instance_name, 100) AS instance_name,
       left(coalesce(nullif(a.volume_name, ''), a.volume_id), 100) AS volume_name,
       EXISTS (SELECT 1
               FROM (SELECT incremental FROM backup_data b
                     WHERE b.volume_id = a.volume_id ORDER BY id DESC LIMIT 2)
               WHERE incremental IS NOT TRUE) AS incremental,
       CASE WHEN v.status NOT IN ('available', 'in-use')
            THEN concat('Volume ', a.volume_id, ' is not trigger new backup task because it is in ',
                        v.status, ' status') END AS reason
FROM $attachments a JOIN cloud_volumes v USING (volume_id)
WHERE a.opted_in AND a.project_id IN $listed_projects
  AND NOT EXISTS (SELECT 1 FROM backup_data b WHERE b.volume_id = a.volume_id
                  AND b.created_at > TIMESTAMP '2024-03-31 11:30:00')
  AND NOT EXISTS (SELECT 1 FROM queue_data q WHERE q.volume_id = a.volume_id
                  AND q.backup_status IN (0, 1))
QUALIFY row_number() OVER (PARTITION BY a.volume_id ORDER BY a.instance_id, a.position) = 1
