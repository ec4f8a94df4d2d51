-- The relation "queue" after a worker has claimed, started and followed its tasks.
WITH claimed AS (
    SELECT * REPLACE (
        CASE WHEN backup_status = 0 AND (volume_id IS NULL OR row_number() OVER (
                      PARTITION BY volume_id, backup_status ORDER BY id) = 1)
             THEN 4 ELSE backup_status END AS backup_status),
        coalesce(project_id IN $listed_projects, false) AS listed
    FROM queue
), answered AS (
    SELECT q.*, c.backup_id AS new_backup_id, c.ts, c.error,
           CASE WHEN q.backup_status IS DISTINCT FROM 4 OR c.event_id IS NULL THEN NULL
                WHEN c.error IS NULL THEN 1
                WHEN contains(c.error, 'No backups available to do an incremental backup') THEN 0
                ELSE 3 END AS answer
    FROM claimed q LEFT JOIN $latest_creates c ON c.task_id = q.id
    WHERE q.backup_status IS DISTINCT FROM 4 OR (q.listed AND q.backup_id = 'NULL')
), started AS (
    SELECT id, project_id, volume_id, listed,
           if(answer = 1, coalesce(new_backup_id, 'NULL'), backup_id) AS backup_id,
           coalesce(answer, backup_status) AS backup_status,
           if(answer = 0, false, incremental) AS incremental,
           if(answer = 3,
              left(concat('Backup (name: ', instance_name, '_', volume_name, '_',
                          CAST(floor(epoch(ts)) AS BIGINT), ') creation for the volume ',
                          volume_id, ' failed. ', left(error, 64)), 255),
              reason) AS reason
    FROM answered
)
SELECT q.id, q.project_id, q.volume_id, q.backup_id,
       CASE WHEN q.backup_status IS DISTINCT FROM 1 THEN q.backup_status
            WHEN q.backup_id = 'NULL' OR r.status IN ('error', 'creating') THEN 3
            ELSE 2 END AS backup_status,
       q.incremental,
       CASE WHEN q.backup_status IS DISTINCT FROM 1 THEN q.reason
            WHEN q.backup_id = 'NULL'
                THEN concat('The backup creation for the volume ', q.volume_id, ' was prefailed.')
            WHEN r.status = 'error'
                THEN concat('The status of backup for the volume ', q.volume_id, ' is error.')
            WHEN r.status = 'creating'
                THEN concat('Cancel backup ', q.backup_id, ' because of timeout.')
            ELSE q.reason END AS reason,
       q.backup_status = 1 AND q.backup_id <> 'NULL' AND r.status = 'creating' AS timed_out
FROM started q LEFT JOIN remote_backups r USING (backup_id)
WHERE q.backup_status IS DISTINCT FROM 1 OR q.backup_id = 'NULL'
   OR (q.listed AND r.status IS NOT NULL)
