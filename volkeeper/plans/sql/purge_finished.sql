SELECT id, project_id, volume_id, backup_status FROM queue_data
WHERE (backup_status IN (2, 3) AND (project_id IS NULL OR project_id IN $listed_projects))
      IS NOT TRUE
