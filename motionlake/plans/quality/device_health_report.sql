WITH delays AS (
    SELECT DISTINCT reading_id,
        arrival - (sensor_time - (sensor_time % 1000 + 1000) % 1000) // 1000 AS delay
    FROM {{arrivals}}
), checked AS (
    SELECT device_id,
        session_id IS NULL OR message_id IS NULL AS unidentified,
        sensor_time IS NULL AS untimed,
        coalesce(delay > 60000000, false) AS late,
        coalesce(delay < -60000000, false) AS from_future,
        coalesce(sensor_name NOT IN (SELECT sensor_name FROM sensor_channels), true) AS unlisted,
        reading_id IN (SELECT reading_id FROM {{range_violations}}) AS out_of_range
    FROM (SELECT DISTINCT * FROM sensor_readings) LEFT JOIN delays USING (reading_id)
)
SELECT device_id, count(*) AS n_readings,
    count(*) FILTER (unidentified) AS n_unidentified,
    count(*) FILTER (untimed) AS n_untimed,
    count(*) FILTER (late) AS n_late,
    count(*) FILTER (from_future) AS n_from_future,
    count(*) FILTER (unlisted) AS n_unknown_sensor,
    count(*) FILTER (out_of_range) AS n_out_of_range,
    count(*) FILTER (
        NOT (unidentified OR untimed OR late OR from_future OR unlisted OR out_of_range)
    ) AS n_sound,
    n_sound / n_readings AS sound_share
FROM checked
GROUP BY device_id
