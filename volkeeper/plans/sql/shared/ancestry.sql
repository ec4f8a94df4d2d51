-- Every backup with each backup on its path to the root, itself included.
WITH RECURSIVE links AS (
    SELECT c.backup_id, c.parent_id
    FROM remote_backups c JOIN remote_backups p ON p.backup_id = c.parent_id
    WHERE p.created_at < c.created_at
), pairs AS (
    SELECT backup_id, backup_id AS ancestor_id, 0 AS distance FROM remote_backups
    UNION ALL
    SELECT p.backup_id, l.parent_id, p.distance + 1
    FROM pairs p JOIN links l ON l.backup_id = p.ancestor_id
)
SELECT * FROM pairs
