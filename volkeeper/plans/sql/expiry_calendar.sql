WITH expiring AS (
    SELECT b.*, coalesce(r.duration, '2w3d') AS retention,
           coalesce(b.created_at + to_months(CAST(r.years * 12 + r.months AS INTEGER))
                    + to_microseconds(1000000 * (
                          r.weeks * 604800 + r.days * 86400 + r.hours * 3600 + r.minutes * 60
                          + r.seconds)),
                    b.created_at + INTERVAL 17 DAY) AS expires_at
    FROM $aged_history b
    LEFT JOIN (SELECT * FROM $instance_retention WHERE valid) r USING (instance_id)
), held AS (
    SELECT *, max({'time': expires_at, 'made': created_at, 'id': id, 'backup_id': backup_id}) OVER (
                  PARTITION BY volume_id, chain_no ORDER BY created_at DESC, id DESC) AS holder
    FROM expiring
)
SELECT backup_id, retention, expires_at, holder.time AS releasable_at,
       CASE WHEN holder.time <> expires_at THEN holder.backup_id END AS held_by
FROM held
