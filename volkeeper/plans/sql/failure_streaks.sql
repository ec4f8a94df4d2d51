WITH neighbours AS (
    SELECT *, lag(created_at) OVER volume AS previous_at, lead(created_at) OVER volume AS next_at,
           sum(backup_completed) OVER volume AS successes
    FROM backup_data WHERE volume_id IS NOT NULL AND backup_completed IN (0, 1)
    WINDOW volume AS (PARTITION BY volume_id ORDER BY id)
)
SELECT volume_id, min(id) AS first_id, max(id) AS last_id, count(*) AS failures,
       first(previous_at ORDER BY id) AS last_good_at, last(next_at ORDER BY id) AS recovered_at
FROM neighbours WHERE backup_completed = 0 GROUP BY volume_id, successes HAVING count(*) >= 2
