WITH own AS (
    SELECT instance_id,
           TIMESTAMP '2024-04-07 12:00:00' - to_months(span_months) - to_microseconds(span_micros)
           AS reach
    FROM $retention_spans WHERE well_formed AND reach >= TIMESTAMP '0001-01-01'
), followed AS (
    SELECT b.*, r.size_gb, l.status AS later_status,
           coalesce(reach, TIMESTAMP '2024-03-21 12:00:00') AS cutoff,
           b.created_at < cutoff AS expired,
           (SELECT count(*) FROM remote_backups_later c
            WHERE c.parent_id = b.backup_id AND c.backup_id <> b.backup_id) AS children
    FROM backup_data b JOIN remote_backups r USING (backup_id)
    LEFT JOIN remote_backups_later l USING (backup_id) LEFT JOIN own USING (instance_id)
)
SELECT backup_id, project_id, size_gb, later_status, children,
       CASE WHEN later_status IS NULL AND (expired OR backup_completed = 0) THEN 'deleted'
            WHEN later_status IS NULL THEN 'lost'
            WHEN NOT expired THEN 'kept'
            WHEN (project_id IN $listed_projects) IS NOT TRUE THEN 'unreachable'
            WHEN children > 0 THEN 'pinned'
            ELSE 'left_over' END AS outcome,
       CASE WHEN expired AND later_status IS NOT NULL
            THEN (epoch_us(cutoff) - epoch_us(created_at)) // 1000000 END AS overdue_s
FROM followed
