WITH due AS (
    SELECT backup_id FROM $aged_history WHERE expired AND held AND project_id IN $listed_projects
), below AS (
    SELECT ancestor_id, max(distance) AS height,
           min(backup_id) FILTER (backup_id NOT IN (SELECT backup_id FROM due)) AS blocked_by
    FROM $ancestry WHERE ancestor_id IN (SELECT backup_id FROM due) GROUP BY ancestor_id
)
SELECT ancestor_id AS backup_id, if(blocked_by IS NULL, height + 1, NULL) AS wave, blocked_by
FROM below
