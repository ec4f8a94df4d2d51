WITH steps AS (
    SELECT id, NULL AS request_id, NULL AS ts, [backup_id] AS backup_id,
           [backup_status] AS backup_status, [incremental] AS incremental, [reason] AS reason
    FROM queue_data
    UNION ALL
    SELECT row_id, request_id, ts,
           if('backup_id' IN present, [doc ->> 'backup_id'], NULL),
           if('backup_status' IN present, [backup_status], NULL),
           if('incremental' IN present, [incremental], NULL),
           if('reason' IN present, [doc ->> 'reason'], NULL)
    FROM $parsed_requests
    WHERE target = 'queue_data' AND op = 'update' AND doc IS NOT NULL
      AND row_id IN (SELECT id FROM queue_data)
)
SELECT id, CAST(row_number() OVER task - 1 AS INTEGER) AS version, request_id,
       (last_value(backup_id IGNORE NULLS) OVER task)[1] AS backup_id,
       (last_value(backup_status IGNORE NULLS) OVER task)[1] AS backup_status,
       (last_value(incremental IGNORE NULLS) OVER task)[1] AS incremental,
       (last_value(reason IGNORE NULLS) OVER task)[1] AS reason,
       ts AS valid_from, lead(ts) OVER task AS valid_to
FROM steps
WINDOW task AS (PARTITION BY id ORDER BY ts NULLS FIRST, request_id)
QUALIFY request_id IS NOT NULL
