WITH successes AS (
    SELECT volume_id, created_at FROM backup_data
    WHERE backup_completed = 1 AND created_at <= TIMESTAMP '2024-03-31 12:00:00'
    UNION ALL
    SELECT volume_id, TIMESTAMP '2024-03-31 12:00:00' FROM $backup_candidates
), lapses AS (
    SELECT volume_id,
           epoch_us(created_at) - epoch_us(greatest(
               lag(created_at) OVER (PARTITION BY volume_id ORDER BY created_at) + INTERVAL 1 DAY,
               TIMESTAMP '2024-03-24 12:00:00')) AS micros
    FROM successes
)
SELECT volume_id, project_id, count(*) AS lapses,
       CAST(sum(micros) // 1000000 AS BIGINT) AS exposed_s, max(micros) // 1000000 AS longest_s
FROM lapses JOIN $backup_candidates USING (volume_id)
WHERE micros > 0 GROUP BY volume_id, project_id
