WITH successes AS (
    SELECT s.volume_id, min(p.ts) - s.ts AS took
    FROM $first_creates s JOIN backup_calls p USING (backup_id)
    WHERE p.kind = 'status' AND p.status = 'available' AND p.ts >= s.ts
    GROUP BY backup_id, s.volume_id, s.ts
), choices (timeout, seconds) AS (
    VALUES ('2min', 120), ('5min', 300), ('15min', 900), ('1h', 3600)
)
SELECT timeout, coalesce(volume_type, 'unknown') AS volume_type, count(*) AS successes,
       count(*) FILTER (took >= to_seconds(seconds)) AS cut_short,
       count(DISTINCT volume_id) - count(DISTINCT volume_id) FILTER (took < to_seconds(seconds))
           AS volumes_never_done
FROM successes LEFT JOIN cloud_volumes USING (volume_id), choices
GROUP BY 1, 2
