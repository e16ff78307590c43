-- The values of the archive that are NaN or outside their channel's range.
SELECT DISTINCT reading_id, channel, device_id, sensor_name, sensor_time, value,
    CASE WHEN isnan(value) THEN 'not_a_number' WHEN value < min_value THEN 'low' ELSE 'high' END
        AS violation
FROM (
    SELECT *,
        unnest(['x', 'y', 'z', 'yaw', 'pitch', 'roll', 'qw', 'qx', 'qy', 'qz']) AS channel,
        unnest([x_value, y_value, z_value, yaw, pitch, roll, qw, qx, qy, qz])::DOUBLE AS value
    FROM sensor_readings
) JOIN sensor_channels USING (sensor_name, channel)
WHERE isnan(value) OR value < min_value OR value > max_value
