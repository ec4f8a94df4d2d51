WITH runs AS (
    SELECT s.ts AS started_at, least(min(c.ts), s.ts + INTERVAL 300 SECOND) AS ended_at
    FROM $first_creates s LEFT JOIN $closing_polls c ON c.backup_id = s.backup_id AND c.ts >= s.ts
    GROUP BY s.backup_id, s.ts
), steps AS (
    SELECT started_at AS moment, 1 AS step FROM runs
    UNION ALL SELECT ended_at, -1 FROM runs
    UNION ALL SELECT date_trunc('hour', started_at), 0 FROM runs
), levels AS (
    SELECT *, sum(step) OVER (ORDER BY moment) AS running FROM steps
)
SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 1) AS started,
       CAST(max(running) AS BIGINT) AS peak_running
FROM levels GROUP BY hour_start HAVING started > 0
