WITH oldest AS (
    SELECT volume_id, instance_id, min(created_at) AS oldest_at
    FROM backup_data WHERE volume_id IS NOT NULL GROUP BY ALL
), own AS (
    SELECT instance_id, span_months, span_micros FROM $retention_spans
    WHERE instance_id IN (SELECT instance_id FROM $instance_retention WHERE valid)
)
SELECT volume_id, instance_id, oldest_at,
       least(CAST(oldest_at + to_microseconds(coalesce(span_micros, 17 * 86400000000))
                            + to_months(coalesce(span_months, 0)) AS DATE),
             DATE '2024-03-31' + 64) AS due_day
FROM oldest LEFT JOIN own USING (instance_id)
