SELECT backup_id, s.project_id, s.volume_id, s.incremental,
       if(f.status = 'error', 0, 1) AS backup_completed,
       if(f.status = 'error', f.ts - to_seconds(315360000), f.ts) AS created_at,
       backup_id NOT IN (SELECT b.backup_id FROM backup_data b) AS appended
FROM $first_creates s JOIN $first_final_polls f USING (backup_id)
