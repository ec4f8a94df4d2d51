SELECT backup_id, instance_id, created_at, own_cutoff AS cutoff, expired FROM $aged_history
