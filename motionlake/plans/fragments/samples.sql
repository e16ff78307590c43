-- One finite three-axis sample per session, sensor and time.
SELECT *, x_value::DOUBLE AS x, y_value::DOUBLE AS y, z_value::DOUBLE AS z,
    sqrt(x * x + y * y + z * z) AS magnitude
FROM {{windowed_archive}}
WHERE session_id IS NOT NULL AND sensor_name IS NOT NULL
    AND isfinite(x_value) AND isfinite(y_value) AND isfinite(z_value)
QUALIFY row_number() OVER (
    PARTITION BY session_id, sensor_name, sensor_time ORDER BY reading_id
) = 1
