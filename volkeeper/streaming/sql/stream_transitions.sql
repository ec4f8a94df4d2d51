WITH deciding AS (
    SELECT * FROM $closing_polls
    QUALIFY row_number() OVER (PARTITION BY backup_id ORDER BY ts, event_id) = 1
)
SELECT backup_id,
       CASE WHEN d.ts IS NULL THEN 'running' WHEN d.http_status = 404 THEN 'removed'
            WHEN d.status = 'error' THEN 'failed' ELSE 'completed' END AS outcome,
       CASE outcome WHEN 'running' THEN 1 WHEN 'failed' THEN 3 WHEN 'completed' THEN 2 END
           AS backup_status,
       d.ts AS decided_at
FROM (SELECT DISTINCT backup_id FROM backup_calls WHERE kind = 'status' AND backup_id IS NOT NULL)
LEFT JOIN deciding d USING (backup_id)
