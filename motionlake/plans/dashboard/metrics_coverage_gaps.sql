WITH starts AS (SELECT DISTINCT sensor_name, epoch_us(startdate) AS start FROM sensor_metrics),
gaps AS (
    SELECT sensor_name, start AS gap_to,
        lag(start) OVER (PARTITION BY sensor_name ORDER BY start) + 10000000 AS gap_from
    FROM starts
)
SELECT sensor_name, make_timestamp(gap_from) AS gap_start, make_timestamp(gap_to) AS gap_end,
    (gap_to - gap_from) // 10000000 AS n_missing,
    EXISTS (
        SELECT 1 FROM starts
        WHERE starts.sensor_name IS DISTINCT FROM gaps.sensor_name
            AND start >= gap_from AND start < gap_to
    ) AS others_reported
FROM gaps
WHERE gap_to > gap_from
