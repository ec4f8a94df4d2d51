SELECT backup_id, project_id, instance_id, delete_order,
       TIMESTAMP '2024-03-31 12:00:00' + to_seconds(2 * (project_turn - 1)) AS not_before
FROM $expired_turns WHERE action = 'request_delete'
