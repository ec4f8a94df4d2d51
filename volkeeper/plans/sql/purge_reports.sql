SELECT * FROM report_timestamp WHERE created_at >= TIMESTAMP '2024-03-21 12:00:00'
