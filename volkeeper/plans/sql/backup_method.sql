WITH schedules AS (
    SELECT volume_id, unnest([0, 1, 2, 4]) AS depth, unnest([0, 3600, 1800, 86400]) AS seconds
    FROM cloud_volumes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY volume_id ORDER BY id DESC) AS from_end
    FROM backup_data
)
SELECT volume_id, depth, seconds AS min_interval_s,
       seconds = 0 OR count(id) FILTER (
           created_at > TIMESTAMP '2024-03-31 12:00:00' - to_seconds(seconds)) = 0 AS due,
       count(id) FILTER (from_end <= depth AND incremental IS NOT TRUE) > 0 AS incremental
FROM schedules LEFT JOIN ranked USING (volume_id)
GROUP BY volume_id, depth, seconds
