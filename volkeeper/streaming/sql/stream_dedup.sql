WITH asked AS (
    SELECT doc ->> 'volume_id' AS volume_id, count(*) AS requests, min(ts) AS first_at,
           first(request_id ORDER BY ts, request_id) AS first_id
    FROM $parsed_requests
    WHERE target = 'queue_data' AND op = 'insert' AND backup_status = 0 GROUP BY ALL
), busy AS (
    SELECT volume_id FROM queue_data WHERE backup_status IN (0, 1)
)
SELECT volume_id, requests,
       if(volume_id IN (SELECT * FROM busy), NULL, first_id) AS admitted_request_id,
       if(volume_id IN (SELECT * FROM busy), NULL, first_at) AS admitted_at
FROM asked WHERE volume_id <> ''
