SELECT project_id,
       count(*) AS expired,
       count(*) FILTER (action = 'request_delete') AS requests,
       2 * max(turn) FILTER (action = 'request_delete') AS fleet_wait_s,
       2 * max(project_turn) FILTER (action = 'request_delete') AS own_wait_s,
       CAST(ceil(own_wait_s / 1200) - 1 AS BIGINT) AS skipped_cycles
FROM $expired_turns
GROUP BY project_id
HAVING requests > 0
