WITH targets AS (
    SELECT *, TIMESTAMP '2024-03-31 12:00:00' - to_days(days_back) AS target
    FROM (SELECT volume_id, unnest([0, 1, 7, 30]) AS days_back FROM cloud_volumes)
), usable AS (
    SELECT * FROM backup_data WHERE backup_completed = 1
      AND backup_id IN (SELECT backup_id FROM remote_backups WHERE status = 'available')
)
SELECT t.volume_id, days_back, backup_id, created_at,
       (epoch_us(target) - epoch_us(created_at)) // 1000000 AS loss_s
FROM targets t LEFT JOIN usable u ON u.volume_id = t.volume_id AND u.created_at <= t.target
QUALIFY row_number() OVER (PARTITION BY t.volume_id, days_back ORDER BY created_at DESC, id DESC) = 1
