WITH polls AS (
    SELECT *, unnest(range(TIMESTAMP '2024-03-31 11:55:00', TIMESTAMP '2024-03-31 12:00:00',
                           INTERVAL 1 MINUTE)) AS polled_at
    FROM queue_data WHERE backup_status = 1
), seen AS (
    SELECT p.id, p.polled_at,
           CASE WHEN p.backup_id = 'NULL' THEN 'prefailed'
                WHEN (p.project_id IN $listed_projects) IS NOT TRUE OR c.http_status = 404
                    THEN 'removed'
                WHEN c.status = 'error' THEN 'failed'
                WHEN c.status <> 'creating' THEN 'completed' END AS found
    FROM polls p LEFT JOIN backup_calls c
        ON c.backup_id = p.backup_id AND c.kind = 'status' AND c.ts <= p.polled_at
       AND (c.http_status = 404 OR c.status IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY p.id, polled_at ORDER BY c.ts DESC, c.event_id DESC) = 1
), deciding AS (
    SELECT id, arg_min(found, polled_at) AS found, min(polled_at) AS polled_at
    FROM seen WHERE found IS NOT NULL GROUP BY id
)
SELECT id, backup_id, coalesce(found, 'timed_out') AS outcome,
       CASE found WHEN 'completed' THEN 2 WHEN 'removed' THEN NULL ELSE 3 END AS backup_status,
       coalesce(polled_at, TIMESTAMP '2024-03-31 12:00:00') AS decided_at
FROM queue_data q LEFT JOIN deciding USING (id) WHERE q.backup_status = 1
