WITH failed AS (
    SELECT *,
           regexp_replace(reason, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}', '<id>', 'g')
               AS no_ids,
           regexp_replace(no_ids, '[0-9]+', '<n>', 'g') AS no_numbers,
           trim(regexp_replace(no_numbers, '[ \t\r\n]+', ' ', 'g'), ' ') AS one_line
    FROM queue_data WHERE backup_status = 3
)
SELECT coalesce(nullif(one_line, ''), '(none)') AS pattern, count(*) AS tasks,
       count(DISTINCT volume_id) AS volumes, count(DISTINCT project_id) AS projects,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM failed GROUP BY ALL
