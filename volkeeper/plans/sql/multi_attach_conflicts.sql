SELECT *, (opted_in > 0 AND opted_in < servers) OR retention_texts > 1 AS conflict
FROM (SELECT volume_id, count(DISTINCT instance_id) AS servers,
             count(DISTINCT instance_id) FILTER (a.opted_in) AS opted_in,
             min(instance_id) FILTER (a.opted_in) AS owner_instance_id,
             count(DISTINCT coalesce(lower(retention_text), '2w3d')) AS retention_texts
      FROM $attachments a WHERE volume_id IS NOT NULL GROUP BY volume_id)
WHERE servers >= 2
