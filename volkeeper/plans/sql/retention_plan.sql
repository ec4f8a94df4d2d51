SELECT backup_id, action FROM $retention_cycle
