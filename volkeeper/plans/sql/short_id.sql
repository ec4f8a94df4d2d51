WITH numbers AS (
    SELECT backup_id,
           CASE WHEN regexp_full_match(
                    backup_id,
                    '(?i)[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
                THEN CAST('0x' || backup_id[16:18] || backup_id[10:13] || backup_id[1:8] AS BIGINT)
           END AS bits
    FROM backup_data
)
SELECT backup_id,
       CASE WHEN bits IS NOT NULL THEN array_to_string(
           [substr('abcdefghijklmnopqrstuvwxyz234567', ((bits >> shift) & 31) + 1, 1)
            FOR shift IN range(55, -1, -5)], '') END AS short_id
FROM numbers
