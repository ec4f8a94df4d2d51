-- The worker's cycle, on the listing that the latest answered polls amount to.
WITH answers AS (
    SELECT * FROM backup_calls
    WHERE kind = 'status' AND (http_status = 404 OR status IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY backup_id ORDER BY ts DESC, event_id DESC) = 1
), remote_backups AS (
    SELECT backup_id, coalesce(status, 'creating') AS status
    FROM (SELECT backup_id FROM queue_data UNION SELECT backup_id FROM backup_calls)
    LEFT JOIN answers USING (backup_id)
    WHERE http_status IS DISTINCT FROM 404
)
SELECT * FROM $worker_cycle
