SELECT b.*, action, delete_order,
       row_number() OVER (ORDER BY first_id, created_at DESC, id DESC) AS turn,
       row_number() OVER (
           PARTITION BY project_id ORDER BY first_id, created_at DESC, id DESC) AS project_turn
FROM (SELECT *, min(id) OVER (PARTITION BY instance_id) AS first_id FROM backup_data) b
JOIN $retention_cycle USING (backup_id)
WHERE action <> 'keep'
