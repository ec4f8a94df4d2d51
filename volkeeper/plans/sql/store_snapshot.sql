WITH cells AS (
    SELECT 'backup_data' AS table_name, id, created_at, 2 AS last_version,
           len([cell FOR cell IN json_extract_string(to_json(t), '$.*') IF cell IS NULL]) AS nulls
    FROM backup_data t
    UNION ALL
    SELECT 'queue_data', id, created_at, if(backup_status IN (2, 3), 1, 2),
           len([cell FOR cell IN json_extract_string(to_json(t), '$.*') IF cell IS NULL])
    FROM queue_data t
    UNION ALL
    SELECT 'report_timestamp', id, created_at,
           if(created_at < TIMESTAMP '2024-03-21 12:00:00', 1, 2),
           len([cell FOR cell IN json_extract_string(to_json(t), '$.*') IF cell IS NULL])
    FROM report_timestamp t
), versions AS (
    SELECT version, unnest(['backup_data', 'queue_data', 'report_timestamp']) AS table_name
    FROM (VALUES (0), (1), (2)) AS given (version)
)
SELECT v.version, v.table_name, count(id) AS row_count,
       CAST(coalesce(sum(c.nulls), 0) AS BIGINT) AS null_cells,
       min(id) AS min_id, max(id) AS max_id, max(created_at) AS newest
FROM versions v
LEFT JOIN cells c ON c.table_name = v.table_name AND v.version BETWEEN 1 AND c.last_version
GROUP BY ALL
