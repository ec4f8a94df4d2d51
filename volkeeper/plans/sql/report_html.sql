WITH lines AS (
    SELECT project_id, backup_status, id,
           (row_number() OVER (PARTITION BY project_id ORDER BY backup_status, id) + 499) // 500
               AS page,
           concat('Volume ID: ', coalesce(volume_id, 'None'),
                  if(backup_status = 2,
                     concat(', Backup ID: ', backup_id,
                            ', Backup mode: ', if(incremental, 'Incremental', 'Full')),
                     concat(', Reason: ', coalesce(reason, 'None'))),
                  ', Created at: ', strftime(created_at, '%Y-%m-%d %H:%M:%S'),
                  ', Last updated at: ',
                  coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S'), 'None')) AS raw,
           replace(replace(replace(raw, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS line
    FROM queue_data WHERE backup_status IN (2, 3)
), lists AS (
    SELECT project_id, page,
           string_agg(line, '<br>' ORDER BY id) FILTER (backup_status = 2) AS successes,
           string_agg(line, '<br>' ORDER BY id) FILTER (backup_status = 3) AS failures
    FROM lines GROUP BY ALL
), headings AS (
    SELECT *, CAST(in_use AS HUGEINT) + reserved AS taken,
           CAST(nullif(quota_limit, 0) AS HUGEINT) AS bound,
           (abs(taken) * 20000 + abs(bound)) // (2 * abs(bound)) AS units,
           if(units > 0 AND quota_usage < 0, '-', '') || (units // 10000) || '.'
               || lpad(CAST(units % 10000 AS VARCHAR), 4, '0') AS rate,
           concat(project_name, ' (ID: ', project_id, ')') AS title
    FROM $quota_usage JOIN cloud_projects USING (project_id) WHERE resource = 'backup_gigabytes'
)
SELECT project_id, CAST(page AS INTEGER) AS page,
       concat('<h3>2024-03-31 12:00:00</h3><br><h3>Project: ',
              replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
              '</h3><h3>Quota Usage (Backup Gigabytes)</h3><FONT COLOR=', quota_color,
              '><h4>Limit: ', coalesce(CAST(quota_limit AS VARCHAR), 'None'),
              ' GB, In Use: ', coalesce(CAST(in_use AS VARCHAR), 'None'),
              ' GB, Reserved: ', coalesce(CAST(reserved AS VARCHAR), 'None'),
              ' GB, Total rate: ', coalesce(rate, 'None'),
              '</h4></FONT><h3>Success List</h3><FONT COLOR=GREEN><h4>',
              coalesce(successes, '<br>'),
              '</h4></FONT><br><h3>Failed List</h3><FONT COLOR=RED><h4>',
              coalesce(failures, '<br>'), '</h4></FONT><br>') AS content
FROM lists JOIN headings USING (project_id)
