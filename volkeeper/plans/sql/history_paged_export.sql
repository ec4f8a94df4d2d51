WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY project_id) AS total,
           row_number() OVER (PARTITION BY project_id ORDER BY created_at DESC, id DESC) AS row_no
    FROM backup_data
)
SELECT project_id, (row_no + 99) // 100 AS page, CAST(count(*) AS INTEGER) AS row_count,
       arg_min(id, row_no) AS first_id, arg_max(id, row_no) AS marker_id,
       max(created_at) AS newest, min(created_at) AS oldest, max(row_no) < max(total) AS has_next
FROM numbered GROUP BY project_id, page
