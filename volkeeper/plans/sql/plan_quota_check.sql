WITH planned AS (
    SELECT q.id, q.project_id, p.backup_gigabytes AS sizes, p.backups AS counts,
           row_number() OVER project AS position,
           CAST(sum(v.size_gb) OVER project AS BIGINT) AS needed_gb
    FROM queue_data q JOIN cloud_projects p USING (project_id)
    JOIN cloud_volumes v USING (volume_id)
    WHERE q.backup_status = 0
    WINDOW project AS (PARTITION BY q.project_id ORDER BY q.id)
)
SELECT id, project_id, position, needed_gb,
       CASE WHEN sizes.limit >= 0
             AND list_sum([sizes.in_use, sizes.reserved, needed_gb]) > sizes.limit THEN 'over_size'
            WHEN counts.limit >= 0
             AND list_sum([counts.in_use, counts.reserved, position]) > counts.limit
                THEN 'over_count'
            ELSE 'fits' END AS verdict
FROM planned
