WITH samples AS (
    SELECT session_id, sensor_time, arg_min(sensor_accuracy, reading_id) AS sensor_accuracy
    FROM sensor_readings
    WHERE sensor_name = 'magnetometer' AND session_id IS NOT NULL AND sensor_time IS NOT NULL
        AND isfinite(sensor_accuracy)
    GROUP BY ALL
),
starts AS (
    SELECT *, row_number() OVER session AS place, count(*) OVER (PARTITION BY session_id) AS n
    FROM samples
    WINDOW session AS (PARTITION BY session_id ORDER BY sensor_time)
    QUALIFY sensor_accuracy IS DISTINCT FROM lag(sensor_accuracy) OVER session
)
SELECT session_id, sensor_time AS valid_from, lead(sensor_time) OVER spans AS valid_to,
    sensor_accuracy, coalesce(lead(place) OVER spans, n + 1) - place AS n_samples
FROM starts
WINDOW spans AS (PARTITION BY session_id ORDER BY sensor_time)
