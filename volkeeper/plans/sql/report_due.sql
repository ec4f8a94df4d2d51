WITH periods AS (
    SELECT period_s, TIMESTAMP '2024-03-31 12:00:00' AS now
    FROM (VALUES (600), (86400), (604800)) AS given (period_s)
)
SELECT period_s, count(id) FILTER (created_at > now - to_seconds(period_s)) = 0 AS due,
       max(created_at) AS last_report_at,
       if(due, count(id) FILTER (created_at < now - to_seconds(10 * period_s)), 0) AS purged,
       count(id) - purged AS kept
FROM periods LEFT JOIN report_timestamp ON true
GROUP BY period_s
