WITH intervals AS (
    SELECT device_id, sensor_name,
        sensor_time - lag(sensor_time) OVER (
            PARTITION BY device_id, session_id, sensor_name ORDER BY sensor_time
        ) AS gap
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND session_id IS NOT NULL AND sensor_name IS NOT NULL
),
ranked AS (
    SELECT device_id, sensor_name, count(*) AS n_intervals,
        list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_interval_ns,
        list(gap ORDER BY gap)[(count(*) * 95 + 99) // 100] AS p95_interval_ns
    FROM intervals
    WHERE gap > 0
    GROUP BY ALL
)
SELECT ranked.*, 1e9 / median_interval_ns AS rate_hz,
    count(*) FILTER (2 * gap::HUGEINT > 5 * median_interval_ns::HUGEINT) AS n_stalls
FROM ranked JOIN intervals USING (device_id, sensor_name)
GROUP BY ALL
