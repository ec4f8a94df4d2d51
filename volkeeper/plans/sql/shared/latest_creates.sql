SELECT * FROM backup_calls WHERE kind = 'create'
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, event_id DESC) = 1
