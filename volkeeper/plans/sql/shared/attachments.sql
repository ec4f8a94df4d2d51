SELECT DISTINCT instance_id, project_id, instance_name, position,
       volume.id AS volume_id, volume.name AS volume_name,
       metadata['backup'] AS backup_flag, metadata['retention'] AS retention_text,
       coalesce(lower(metadata['backup']) = 'true', false) AS opted_in
FROM (SELECT *, unnest(attached_volumes) AS volume,
             generate_subscripts(attached_volumes, 1) - 1 AS position
      FROM cloud_servers)
