WITH writes AS (SELECT * FROM $parsed_requests WHERE target = 'queue_data'),
latest AS (
    SELECT row_id, max(ts) AS patched_at,
           last([doc ->> 'backup_id'] ORDER BY ts, request_id)
               FILTER ('backup_id' IN present) AS backup_id,
           last([doc ->> 'volume_id'] ORDER BY ts, request_id)
               FILTER ('volume_id' IN present) AS volume_id,
           last([backup_status] ORDER BY ts, request_id)
               FILTER ('backup_status' IN present) AS backup_status,
           last([incremental] ORDER BY ts, request_id)
               FILTER ('incremental' IN present) AS incremental,
           last([doc ->> 'reason'] ORDER BY ts, request_id) FILTER ('reason' IN present) AS reason
    FROM writes WHERE op = 'update' AND doc IS NOT NULL GROUP BY row_id
)
SELECT q.id,
       coalesce(u.backup_id, [q.backup_id])[1] AS backup_id,
       coalesce(u.volume_id, [q.volume_id])[1] AS volume_id,
       coalesce(u.backup_status, [q.backup_status])[1] AS backup_status,
       coalesce(u.incremental, [q.incremental])[1] AS incremental,
       coalesce(u.reason, [q.reason])[1] AS reason,
       coalesce(u.patched_at, q.updated_at) AS updated_at
FROM queue_data q LEFT JOIN latest u ON u.row_id = q.id
WHERE NOT EXISTS (SELECT 1 FROM writes w WHERE w.op = 'delete' AND w.row_id = q.id)
