SELECT *, coalesce(bool_or(held AND NOT expired) OVER (
              PARTITION BY volume_id, chain_no ORDER BY created_at, id
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS pinned
FROM $aged_history
