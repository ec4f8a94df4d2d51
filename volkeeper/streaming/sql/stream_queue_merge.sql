SELECT id, backup_id, backup_status, incremental, reason, updated_at FROM $patched_queue
