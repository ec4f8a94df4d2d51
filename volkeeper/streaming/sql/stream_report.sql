SELECT project_id, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS period_start,
       count(*) FILTER (status <> 'error') AS completed,
       count(*) FILTER (status = 'error') AS failed, max(ts) AS last_finished_at
FROM $first_final_polls GROUP BY ALL
