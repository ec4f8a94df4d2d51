WITH gets AS (
    SELECT request_id, CASE WHEN regexp_full_match(doc ->> 'id', '0|-?[1-9][0-9]*')
                            THEN doc ->> 'id' END AS digits
    FROM $parsed_requests WHERE target = 'queue_data' AND op = 'get'
)
SELECT request_id,
       CASE WHEN digits IS NULL THEN 'invalid' WHEN q.id IS NULL THEN 'not_found'
            ELSE 'found' END AS result,
       q.id, q.volume_id, q.backup_status
FROM gets LEFT JOIN queue_data q ON CAST(q.id AS VARCHAR) = digits
