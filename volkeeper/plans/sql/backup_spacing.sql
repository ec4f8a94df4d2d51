WITH gaps AS (
    SELECT volume_id, created_at,
           (epoch_us(lead(created_at) OVER (PARTITION BY volume_id ORDER BY created_at))
            - epoch_us(created_at)) // 1000000 AS gap
    FROM backup_data WHERE backup_completed = 1 AND volume_id IS NOT NULL
)
SELECT volume_id, count(*) + 1 AS backups, min(gap) AS min_gap_s,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_s, max(gap) AS max_gap_s,
       first(created_at ORDER BY gap DESC, created_at) AS longest_gap_from,
       count(*) FILTER (gap < 1800) AS too_close
FROM gaps WHERE gap IS NOT NULL GROUP BY volume_id
