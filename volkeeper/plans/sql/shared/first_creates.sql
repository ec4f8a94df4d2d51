SELECT * FROM backup_calls WHERE kind = 'create' AND backup_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY backup_id ORDER BY ts, event_id) = 1
