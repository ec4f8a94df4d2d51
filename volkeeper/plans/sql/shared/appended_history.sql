-- What appending returns, apart from the short ids, which are drawn.
WITH inserts AS (
    SELECT *, nullif(doc ->> 'backup_id', '') AS backup_id
    FROM $parsed_requests WHERE target = 'backup_data' AND op = 'insert' AND doc IS NOT NULL
)
SELECT 'history' AS source, id AS source_id, backup_id, project_id, volume_id, instance_id,
       backup_completed, incremental, created_at
FROM backup_data
UNION ALL
SELECT 'request', request_id, backup_id, doc ->> 'project_id', doc ->> 'volume_id',
       doc ->> 'instance_id', CASE doc ->> 'backup_completed' WHEN '0' THEN 0 WHEN '1' THEN 1 END,
       if('incremental' IN present, incremental, false), ts
FROM inserts
WHERE backup_id IS NULL OR backup_id NOT IN (SELECT backup_id FROM backup_data)
QUALIFY backup_id IS NULL OR row_number() OVER (PARTITION BY backup_id ORDER BY ts, request_id) = 1
