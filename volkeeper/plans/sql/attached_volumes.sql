SELECT instance_id, CAST(position AS INTEGER) AS position, a.project_id, project_name,
       instance_name, volume_id, volume_name, backup_flag, retention_text,
       v.status AS volume_status, size_gb
FROM $attachments a LEFT JOIN cloud_projects USING (project_id)
LEFT JOIN cloud_volumes v USING (volume_id)
