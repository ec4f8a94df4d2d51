SELECT *
FROM (SELECT 'backup_data' AS table_name, id, backup_id, created_at FROM backup_data
      UNION ALL
      SELECT 'queue_data', id, backup_id, created_at FROM queue_data) t
WHERE NOT EXISTS (SELECT 1 FROM store_requests r
                  WHERE r.op = 'delete' AND r.target = t.table_name AND r.row_id = t.id)
