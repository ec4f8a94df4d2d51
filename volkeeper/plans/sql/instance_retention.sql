WITH cutoffs AS (
    SELECT *, TIMESTAMP '2024-03-31 12:00:00'
              - to_months(span_months) - to_microseconds(span_micros) AS reach,
           coalesce(well_formed AND reach >= TIMESTAMP '0001-01-01', false) AS valid
    FROM $retention_spans
)
SELECT instance_id, duration, valid,
       CAST(if(valid, n[1], NULL) AS BIGINT) AS years,
       CAST(if(valid, n[2], NULL) AS BIGINT) AS months,
       CAST(if(valid, n[3], NULL) AS BIGINT) AS weeks,
       CAST(if(valid, n[4], NULL) AS BIGINT) AS days,
       CAST(if(valid, n[5], NULL) AS BIGINT) AS hours,
       CAST(if(valid, n[6], NULL) AS BIGINT) AS minutes,
       CAST(if(valid, n[7], NULL) AS BIGINT) AS seconds,
       if(valid, reach, NULL) AS cutoff
FROM cutoffs
