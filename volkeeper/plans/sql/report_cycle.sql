WITH counted AS (
    SELECT project_id, count(*) FILTER (backup_status = 2) AS succeeded,
           count(*) FILTER (backup_status = 3) AS failed,
           (SELECT count(*) FROM $member_addresses m WHERE m.project_id = q.project_id) AS receivers
    FROM queue_data q WHERE backup_status IN (2, 3) GROUP BY project_id
)
SELECT project_id, succeeded, failed, quota_usage, quota_color, receivers,
       receivers > 0 AS published, if(receivers > 0, succeeded + failed, 0) AS purged
FROM counted JOIN $quota_usage USING (project_id)
WHERE resource = 'backup_gigabytes' AND project_id IN (SELECT project_id FROM $opted_in_servers)
  AND NOT EXISTS (SELECT 1 FROM report_timestamp WHERE created_at > TIMESTAMP '2024-03-30 12:00:00')
