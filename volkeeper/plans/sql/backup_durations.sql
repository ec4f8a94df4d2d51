WITH polls AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.backup_id ORDER BY p.ts, p.event_id) AS poll_no
    FROM (SELECT DISTINCT * FROM backup_calls) p JOIN $first_creates s USING (backup_id)
    WHERE p.kind = 'status' AND p.ts >= s.ts
), closing AS (
    SELECT * FROM polls WHERE http_status = 404 OR status <> 'creating'
    QUALIFY poll_no = min(poll_no) OVER (PARTITION BY backup_id)
), counted AS (
    SELECT backup_id, count(*) AS polls, count(p.error) AS failed_polls
    FROM polls p LEFT JOIN closing c USING (backup_id)
    WHERE c.poll_no IS NULL OR p.poll_no <= c.poll_no GROUP BY backup_id
)
SELECT backup_id, s.volume_id, s.ts AS started_at,
       if(c.http_status = 404, 'gone', c.status) AS final_status,
       (epoch_us(c.ts) - epoch_us(s.ts)) // 1000 AS duration_ms,
       coalesce(n.polls, 0) AS polls, coalesce(n.failed_polls, 0) AS failed_polls
FROM $first_creates s LEFT JOIN closing c USING (backup_id) LEFT JOIN counted n USING (backup_id)
