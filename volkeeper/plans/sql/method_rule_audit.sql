WITH modes AS (
    SELECT *, incremental IS NOT TRUE AS is_full,
           row_number() OVER (PARTITION BY volume_id ORDER BY id) AS row_no
    FROM backup_data WHERE volume_id IS NOT NULL
)
SELECT backup_id, volume_id, if(is_full, 'early_full', 'overdue_full') AS finding,
       row_no - 1 - coalesce(max(row_no) FILTER (is_full) OVER (
           volume ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS incrementals_before
FROM modes
WINDOW volume AS (PARTITION BY volume_id ORDER BY id)
QUALIFY row_no >= 3 AND is_full = (lag(is_full, 1) OVER volume OR lag(is_full, 2) OVER volume)
