SELECT * FROM (
    SELECT backup_id,
           CASE WHEN b.project_id IS NULL OR b.instance_id IS NULL OR b.volume_id IS NULL
                    THEN 'owner_unknown'
                WHEN b.project_id NOT IN $listed_projects THEN 'project_gone'
                WHEN b.volume_id NOT IN (SELECT volume_id FROM cloud_volumes) THEN 'volume_gone'
                WHEN b.instance_id NOT IN (SELECT instance_id FROM cloud_servers) THEN 'server_gone'
                WHEN NOT EXISTS (SELECT 1 FROM $attachments a WHERE a.instance_id = b.instance_id
                                 AND a.volume_id = b.volume_id) THEN 'detached' END AS cause,
           b.project_id, b.volume_id, b.created_at, r.size_gb
    FROM backup_data b JOIN remote_backups r USING (backup_id)
) WHERE cause IS NOT NULL
