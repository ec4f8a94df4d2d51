WITH tasks AS (
    SELECT *, backup_status IN (0, 1, 4) AS is_open,
           backup_id IN (SELECT backup_id FROM backup_data) AS recorded,
           CAST(floor((epoch_us(TIMESTAMP '2024-03-31 12:00:00')
                       - epoch_us(coalesce(updated_at, created_at))) / 1e6) AS BIGINT) AS idle_s
    FROM queue_data
), findings AS (
    SELECT *, 'doubled' AS finding FROM tasks t
    WHERE is_open AND id > (SELECT min(id) FROM tasks o WHERE o.is_open AND o.volume_id = t.volume_id)
    UNION ALL SELECT *, 'stuck_claim' FROM tasks WHERE backup_status = 4 AND idle_s >= 1800
    UNION ALL SELECT *, 'overdue' FROM tasks WHERE backup_status = 1 AND idle_s >= 300
    UNION ALL SELECT *, 'already_recorded' FROM tasks WHERE is_open AND recorded
    UNION ALL SELECT *, 'not_recorded' FROM tasks WHERE backup_status = 2 AND NOT recorded
    UNION ALL SELECT *, 'incomplete' FROM tasks
    WHERE project_id IS NULL OR volume_id IS NULL OR coalesce(backup_status, -1) NOT BETWEEN 0 AND 4
)
SELECT id, finding, volume_id, backup_status, idle_s FROM findings
