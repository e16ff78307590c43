SELECT session_id, min(device_id) AS device_id, count(*) AS n_rows,
    count(DISTINCT reading_id) AS n_readings,
    count(DISTINCT (message_id, sensor_name, sensor_time)) AS n_original,
    count(DISTINCT message_id) AS n_messages,
    count(DISTINCT sensor_name) AS n_sensors,
    min(sensor_time) AS first_time,
    max(sensor_time) AS last_time,
    concat_ws(',',
        CASE WHEN count(*) FILTER (sensor_name = 'accelerometer') = 0 THEN 'accelerometer' END,
        CASE WHEN count(*) FILTER (sensor_name = 'gravity') = 0 THEN 'gravity' END,
        CASE WHEN count(*) FILTER (sensor_name = 'gyroscope') = 0 THEN 'gyroscope' END,
        CASE WHEN count(*) FILTER (sensor_name = 'magnetometer') = 0 THEN 'magnetometer' END,
        CASE WHEN count(*) FILTER (sensor_name = 'orientation') = 0 THEN 'orientation' END
    ) AS missing_sensors
FROM sensor_readings
WHERE session_id IS NOT NULL
GROUP BY session_id
