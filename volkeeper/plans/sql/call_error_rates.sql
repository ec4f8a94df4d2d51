SELECT date_trunc('hour', ts) AS hour_start, kind, count(*) AS calls, count(error) AS failed,
       count(error) FILTER (http_status IS NULL) AS unanswered,
       count(error) FILTER (http_status IN (401, 403)) AS unauthorized,
       count(error) FILTER (http_status >= 500) AS server_errors,
       failed - unanswered - unauthorized - server_errors AS refused,
       failed / calls AS error_rate
FROM (SELECT DISTINCT * FROM backup_calls) GROUP BY hour_start, kind
