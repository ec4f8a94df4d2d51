SELECT * FROM queue_data WHERE backup_status IN (0, 1)
