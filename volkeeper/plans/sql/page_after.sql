WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS row_no FROM backup_data
), placed AS (
    SELECT *, row_no - min(row_no) FILTER (created_at <= TIMESTAMP '2024-03-14 12:00:00') OVER ()
              AS position
    FROM numbered
)
SELECT CAST(position AS INTEGER) AS position, id, backup_id, volume_id, created_at
FROM placed WHERE position BETWEEN 1 AND 200
