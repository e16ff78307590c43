WITH usable AS (
    SELECT *, sqrt(x_value::DOUBLE ** 2 + y_value::DOUBLE ** 2 + z_value::DOUBLE ** 2) AS magnitude
    FROM {{timed_readings}}
    WHERE isfinite(x_value) AND isfinite(y_value) AND isfinite(z_value)
)
SELECT i.reading_id AS impact_id, r.reading_id AS rotation_id, session_id,
    r.sensor_time - i.sensor_time AS offset_ns,
    i.magnitude AS impact_magnitude, r.magnitude AS rotation_magnitude
FROM usable i JOIN usable r USING (session_id)
WHERE i.sensor_name = 'accelerometer' AND i.magnitude > 20 AND r.sensor_name = 'gyroscope'
    AND abs(r.sensor_time::HUGEINT - i.sensor_time) <= 500000000
