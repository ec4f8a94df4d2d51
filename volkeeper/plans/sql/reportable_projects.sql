SELECT project_id, project_name, count(*) FILTER (backup_status = 2) AS succeeded,
       count(*) FILTER (backup_status = 3) AS failed, min(created_at) AS oldest,
       (SELECT count(*) FROM $member_addresses m WHERE m.project_id = q.project_id) AS receivers
FROM queue_data q JOIN cloud_projects USING (project_id)
WHERE backup_status IN (2, 3) AND project_id IN (SELECT project_id FROM $opted_in_servers)
GROUP BY project_id, project_name
