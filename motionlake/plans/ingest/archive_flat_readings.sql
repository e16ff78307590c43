SELECT * EXCLUDE (appended_at),
    make_timestamp((sensor_time - (sensor_time % 1000 + 1000) % 1000) // 1000) AS sensor_timestamp
FROM {{log_readings}}
