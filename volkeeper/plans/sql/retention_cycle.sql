WITH decided AS (
    SELECT *, CASE WHEN NOT expired THEN 'keep'
                   WHEN (project_id IN $listed_projects) IS NOT TRUE THEN 'retry'
                   WHEN NOT held THEN 'delete_row'
                   WHEN pinned THEN 'blocked'
                   ELSE 'request_delete' END AS action
    FROM $pinned_history
)
SELECT backup_id, instance_id, own_cutoff AS cutoff, action,
       CASE WHEN action = 'request_delete' THEN row_number() OVER (
           PARTITION BY instance_id, action ORDER BY created_at DESC, id DESC) END AS delete_order
FROM decided
