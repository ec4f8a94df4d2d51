WITH found AS (
    SELECT 'volume' AS kind, lookup_key, b.*
    FROM (SELECT DISTINCT volume_id AS lookup_key FROM queue_data)
    LEFT JOIN backup_data b ON b.volume_id = lookup_key
    UNION ALL
    SELECT 'backup', lookup_key, b.*
    FROM (SELECT DISTINCT backup_id AS lookup_key FROM delete_requests)
    LEFT JOIN backup_data b ON b.backup_id = lookup_key
)
SELECT kind, lookup_key,
       count(id) OVER (PARTITION BY kind, lookup_key ORDER BY id DESC) AS position,
       * EXCLUDE (kind, lookup_key, updated_at)
FROM found WHERE lookup_key IS NOT NULL
