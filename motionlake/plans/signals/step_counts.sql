WITH RECURSIVE samples AS (
    SELECT session_id, sensor_time,
        magnitude > 1.5
            AND magnitude > lag(magnitude) OVER session
            AND magnitude >= lead(magnitude) OVER session AS is_peak
    FROM {{acceleration}}
    WINDOW session AS (PARTITION BY session_id ORDER BY sensor_time)
),
peaks AS MATERIALIZED (
    SELECT session_id, sensor_time,
        min(sensor_time) OVER (
            PARTITION BY session_id ORDER BY sensor_time
            RANGE BETWEEN 350000000 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS next_step
    FROM samples
    WHERE is_peak
),
steps AS (
    SELECT session_id, min(sensor_time) AS sensor_time FROM peaks GROUP BY ALL
    UNION ALL
    SELECT session_id, next_step
    FROM steps JOIN peaks USING (session_id, sensor_time)
    WHERE next_step IS NOT NULL
)
SELECT session_id, count(*) AS n_samples, count(*) FILTER (is_peak) AS n_peaks,
    count(steps.sensor_time) AS n_steps,
    min(steps.sensor_time) AS first_step_time,
    max(steps.sensor_time) AS last_step_time
FROM samples LEFT JOIN steps USING (session_id, sensor_time)
GROUP BY session_id
