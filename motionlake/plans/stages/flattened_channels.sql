SELECT record_offset, position, sensor_name,
    x_value, y_value, z_value, yaw, pitch, roll, qw, qx, qy, qz
FROM {{log_readings}}
