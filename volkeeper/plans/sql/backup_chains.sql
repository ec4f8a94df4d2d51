WITH chained AS (
    SELECT *, count(*) FILTER (incremental IS NOT TRUE)
              OVER (PARTITION BY volume_id ORDER BY created_at, id) AS chain_no
    FROM backup_data WHERE volume_id IS NOT NULL
)
SELECT backup_id, volume_id, chain_no, row_number() OVER links AS position,
       count(*) OVER (PARTITION BY volume_id, chain_no) AS chain_length,
       CASE WHEN chain_no > 0 THEN first_value(backup_id) OVER links END AS base_backup_id
FROM chained
WINDOW links AS (PARTITION BY volume_id, chain_no ORDER BY created_at, id)
