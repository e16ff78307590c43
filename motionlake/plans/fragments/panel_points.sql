-- The points that the panels draw.
SELECT sensor_name, position, startdate,
    unnest(CASE sensor_name
        WHEN 'orientation' THEN ['Yaw', 'Pitch', 'Roll', 'QW', 'QX', 'QY', 'QZ']
        ELSE ['X', 'Y', 'Z']
    END) AS series,
    unnest(CASE sensor_name
        WHEN 'orientation' THEN [avg_yaw, avg_pitch, avg_roll, avg_qw, avg_qx, avg_qy, avg_qz]
        ELSE [avg_x_value, avg_y_value, avg_z_value]
    END) AS value
FROM {{latest_rows}}
