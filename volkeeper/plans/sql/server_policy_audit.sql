WITH servers AS (
    SELECT *, coalesce(lower(metadata['backup']), '') AS flag,
           CAST(coalesce(list_unique([v.id FOR v IN attached_volumes]), 0) AS INTEGER) AS volumes
    FROM cloud_servers
), findings AS (
    SELECT *, 'unclear_flag' AS finding FROM servers
    WHERE map_contains(metadata, 'backup') AND flag NOT IN ('true', 'false')
    UNION ALL SELECT *, 'key_case' FROM servers
    WHERE len([k FOR k IN map_keys(metadata)
               IF lower(k) IN ('backup', 'retention') AND k <> lower(k)]) > 0
    UNION ALL SELECT *, 'bad_retention' FROM servers
    WHERE instance_id IN (SELECT instance_id FROM $instance_retention WHERE NOT valid)
    UNION ALL SELECT *, 'retention_without_backup' FROM servers
    WHERE map_contains(metadata, 'retention') AND flag <> 'true'
    UNION ALL SELECT *, 'no_volumes' FROM servers WHERE flag = 'true' AND volumes = 0
)
SELECT DISTINCT instance_id, finding, project_id, volumes FROM findings
