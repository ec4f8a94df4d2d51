SELECT 'queue' AS source, id AS source_id, backup_id, volume_id, backup_status, incremental,
       reason, updated_at
FROM $patched_queue
UNION ALL
SELECT 'request', request_id, doc ->> 'backup_id', doc ->> 'volume_id', backup_status,
       if('incremental' IN present, incremental, false), doc ->> 'reason', NULL
FROM $parsed_requests WHERE target = 'queue_data' AND op = 'insert' AND doc IS NOT NULL
