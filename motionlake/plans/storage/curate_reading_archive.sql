WITH repaired AS (
    SELECT DISTINCT * REPLACE (
        translate(trim(sensor_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS sensor_name
    )
    FROM sensor_readings
),
bad_values AS (
    SELECT reading_id
    FROM (
        SELECT *,
            unnest(['x', 'y', 'z', 'yaw', 'pitch', 'roll', 'qw', 'qx', 'qy', 'qz']) AS channel,
            unnest([x_value, y_value, z_value, yaw, pitch, roll, qw, qx, qy, qz])::DOUBLE AS value
        FROM repaired
    ) JOIN sensor_channels USING (sensor_name, channel)
    WHERE value IS NULL OR isnan(value) OR value < min_value OR value > max_value
),
checked AS (
    SELECT reading_id, session_id, sensor_name, sensor_time,
        CASE
            WHEN session_id IS NULL OR sensor_time IS NULL THEN 'unidentified'
            WHEN (sensor_name IN (SELECT sensor_name FROM sensor_channels)) IS NOT TRUE
                THEN 'unknown_sensor'
            WHEN reading_id IN (
                SELECT reading_id FROM {{arrivals}} WHERE abs(micros - arrival) > 172800000000
            ) THEN 'bad_time'
            WHEN reading_id IN (FROM bad_values) THEN 'bad_value'
        END AS fault
    FROM repaired
)
SELECT * EXCLUDE (fault),
    coalesce(fault, if(reading_id = min(reading_id) OVER same, 'clean', 'duplicate')) AS verdict
FROM checked
WINDOW same AS (PARTITION BY session_id, sensor_name, sensor_time, fault)
