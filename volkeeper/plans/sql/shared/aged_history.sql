SELECT b.*,
       coalesce(r.cutoff, TIMESTAMP '2024-03-14 12:00:00') AS own_cutoff,
       b.created_at < own_cutoff AS expired,
       b.backup_id IN (SELECT backup_id FROM remote_backups) AS held,
       CASE WHEN b.volume_id IS NULL THEN b.id
            ELSE count(*) FILTER (b.incremental IS NOT TRUE)
                 OVER (PARTITION BY b.volume_id ORDER BY b.created_at, b.id) END AS chain_no
FROM backup_data b LEFT JOIN $instance_retention r USING (instance_id)
