SELECT * FROM (
    SELECT backup_id, task_id, volume_id, ts AS started_at, ts + INTERVAL 300 SECOND AS deadline,
           (SELECT min(c.ts) FROM $closing_polls c WHERE c.backup_id = s.backup_id)
               AS closed_late_at
    FROM $first_creates s
)
WHERE deadline <= TIMESTAMP '2024-03-31 12:00:00'
  AND (closed_late_at IS NULL OR closed_late_at >= deadline)
