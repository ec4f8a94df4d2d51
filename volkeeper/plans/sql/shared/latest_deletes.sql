SELECT * FROM backup_calls WHERE kind = 'delete'
QUALIFY row_number() OVER (PARTITION BY backup_id ORDER BY ts DESC, event_id DESC) = 1
