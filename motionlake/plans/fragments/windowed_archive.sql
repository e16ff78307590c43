-- The timed rows of the archive with their 10-second window and their time in microseconds.
SELECT *,
    make_timestamp((sensor_time - (sensor_time % 10000000000 + 10000000000) % 10000000000) // 1000)
        AS startdate,
    (sensor_time - (sensor_time % 1000 + 1000) % 1000) // 1000 AS micros
FROM sensor_readings
WHERE sensor_time IS NOT NULL
