WITH members AS (
    SELECT request_id, doc, backup_status, incremental, doc ->> 'incremental' AS flag_text,
           doc ->> 'backup_id' AS backup_id, nullif(doc ->> 'project_id', '') AS project_id,
           nullif(doc ->> 'volume_id', '') AS volume_id, doc ->> 'instance_id' AS instance_id,
           doc ->> 'volume_name' AS volume_name, doc ->> 'instance_name' AS instance_name,
           doc ->> 'reason' AS reason
    FROM $parsed_requests WHERE target = 'queue_data' AND op = 'insert'
), checked AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'bad_json'
                   WHEN NOT regexp_full_match(replace(project_id, '-', ''), '[0-9a-fA-F]{32}')
                     OR NOT regexp_full_match(replace(volume_id, '-', ''), '[0-9a-fA-F]{32}')
                       THEN 'bad_uuid'
                   WHEN backup_status IS NULL THEN 'bad_status'
                   WHEN flag_text NOT IN ('true', 'false') THEN 'bad_flag'
                   WHEN length(backup_id) > 100 OR length(instance_id) > 100
                     OR length(volume_name) > 100 OR length(instance_name) > 100
                     OR length(reason) > 255 THEN 'too_long' END AS problem
    FROM members
)
SELECT request_id, problem, backup_id, project_id, volume_id, instance_id, backup_status,
       volume_name, instance_name, incremental, reason
FROM checked WHERE problem IS NULL
UNION ALL BY NAME
SELECT request_id, problem FROM checked WHERE problem IS NOT NULL
