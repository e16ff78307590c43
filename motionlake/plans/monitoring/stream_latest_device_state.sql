SELECT * EXCLUDE (message_id, recording_timestamp)
FROM sensor_readings
WHERE device_id IS NOT NULL AND sensor_name IS NOT NULL AND sensor_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, sensor_name ORDER BY sensor_time DESC, reading_id DESC
) = 1
