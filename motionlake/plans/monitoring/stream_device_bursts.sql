WITH times AS (
    SELECT device_id, micros, count(*) AS n,
        coalesce(micros - lag(micros) OVER (PARTITION BY device_id ORDER BY micros), 0) AS pause
    FROM {{windowed_archive}}
    WHERE device_id IS NOT NULL
    GROUP BY device_id, micros
)
SELECT device_id, make_timestamp(min(micros)) AS burst_start,
    make_timestamp(max(micros)) AS burst_end, sum(n)::BIGINT AS n_rows
FROM (
    SELECT *, count_if(pause > 30000000) OVER (PARTITION BY device_id ORDER BY micros) AS burst
    FROM times
)
GROUP BY device_id, burst
