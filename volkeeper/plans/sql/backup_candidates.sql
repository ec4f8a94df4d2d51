SELECT a.volume_id, a.instance_id, a.project_id, left(a.instance_name, 100) AS instance_name,
       left(coalesce(nullif(a.volume_name, ''), a.volume_id), 100) AS volume_name, v.status,
       v.status IN ('available', 'in-use') AS can_back_up
FROM $attachments a JOIN cloud_volumes v USING (volume_id)
WHERE a.opted_in AND a.project_id IN $listed_projects
QUALIFY row_number() OVER (PARTITION BY a.volume_id ORDER BY a.instance_id, a.position) = 1
