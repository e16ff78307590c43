-- Each uploaded value of a chart series, with its window.
WITH readings AS (
    SELECT received_at, reading ->> '$.name' AS sensor_name,
        CASE WHEN json_type(reading, '$.time') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(reading ->> '$.time' AS BIGINT) END AS sensor_time,
        CASE WHEN list_has_all(
            ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(reading, '$.values.*')
        ) THEN json_extract(reading, '$.values') END AS channels
    FROM {{upload_readings}}
),
plotted AS (
    SELECT *, (sensor_time % 10000000000 + 10000000000) % 10000000000 AS into_window,
        unnest(CASE sensor_name
            WHEN 'orientation' THEN ['Yaw', 'Pitch', 'Roll', 'QW', 'QX', 'QY', 'QZ']
            ELSE ['X', 'Y', 'Z']
        END) AS series
    FROM readings
    WHERE sensor_time IS NOT NULL AND sensor_name IN
        ('accelerometer', 'gyroscope', 'gravity', 'orientation', 'magnetometer')
)
SELECT received_at, sensor_name, series,
    make_timestamp((sensor_time - into_window) // 1000) AS startdate,
    (channels ->> ('$.' || lower(series)))::DOUBLE::FLOAT::DOUBLE AS value
FROM plotted
