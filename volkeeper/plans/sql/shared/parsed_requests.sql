SELECT *,
       CASE WHEN regexp_full_match(doc ->> 'backup_status', '[0-4]')
            THEN CAST(doc ->> 'backup_status' AS INTEGER) END AS backup_status,
       CASE doc ->> 'incremental' WHEN 'true' THEN true WHEN 'false' THEN false END AS incremental,
       json_keys(doc) AS present
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                     THEN TRY_CAST(payload AS JSON) END AS doc
      FROM (SELECT DISTINCT * FROM store_requests))
