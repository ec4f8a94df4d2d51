WITH texts AS (
    SELECT DISTINCT instance_id, lower(metadata['retention']) AS duration
    FROM cloud_servers WHERE map_contains(metadata, 'retention')
), numbers AS (
    SELECT *, duration <> '' AND regexp_full_match(
                  duration, '(\d+y)?(\d+mon)?(\d+w)?(\d+d)?(\d+h)?(\d+min)?(\d+s)?') AS well_formed,
           [CAST('0' || regexp_extract(duration, '(\d+)' || unit, 1) AS DOUBLE)
            FOR unit IN ['y', 'mon', 'w', 'd', 'h', 'min', 's']] AS n
    FROM texts
)
SELECT *, CAST(least(n[1] * 12 + n[2], 1e5) AS INTEGER) AS span_months,
       1000000 * CAST(least(n[3] * 604800 + n[4] * 86400 + n[5] * 3600 + n[6] * 60 + n[7], 1e11)
                      AS BIGINT) AS span_micros
FROM numbers
