SELECT listing, CAST(position AS INTEGER) AS position, id, created_at
FROM (SELECT 'newest_backups' AS listing, id, created_at,
             row_number() OVER (ORDER BY created_at DESC, id DESC) AS position
      FROM backup_data
      UNION ALL
      SELECT 'oldest_failures', id, created_at, row_number() OVER (ORDER BY created_at, id)
      FROM queue_data WHERE backup_status = 3
      UNION ALL
      SELECT 'first_reports', id, created_at, row_number() OVER (ORDER BY id)
      FROM report_timestamp)
WHERE position <= 100
