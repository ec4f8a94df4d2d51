SELECT DISTINCT instance_id, project_id, instance_name
FROM cloud_servers WHERE lower(metadata['backup']) = 'true'
