SELECT kind, subject, event_id, ts, backup_id, http_status, status, error,
       count(*) OVER same AS calls,
       count(*) FILTER (received_at > ts + INTERVAL 3600 SECONDS) OVER same AS late_calls
FROM (SELECT DISTINCT *, if(kind = 'create', CAST(task_id AS VARCHAR), backup_id) AS subject
      FROM backup_calls)
WHERE subject IS NOT NULL
WINDOW same AS (PARTITION BY kind, subject)
QUALIFY row_number() OVER (PARTITION BY kind, subject ORDER BY ts DESC, event_id DESC) = 1
