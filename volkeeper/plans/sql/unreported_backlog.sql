SELECT * FROM (
    SELECT project_id,
           CASE WHEN (project_id IN $listed_projects) IS NOT TRUE THEN 'unlisted'
                WHEN project_id NOT IN (SELECT project_id FROM $opted_in_servers) THEN 'no_opt_in'
                WHEN project_id NOT IN (SELECT project_id FROM $member_addresses) THEN 'no_receiver'
           END AS cause,
           count(*) AS tasks, count(*) FILTER (backup_status = 3) AS failed,
           min(created_at) AS oldest
    FROM queue_data WHERE backup_status IN (2, 3) GROUP BY project_id
) WHERE cause IS NOT NULL
