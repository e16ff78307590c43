SELECT startdate, sensor_name, channel,
    count(*) FILTER (NOT is_late) AS n_on_time,
    count(*) FILTER (is_late) AS n_late,
    avg(value) FILTER (NOT is_late) AS on_time_mean,
    avg(value) AS final_mean,
    max(appended_utc) AS last_appended_at
FROM (
    SELECT *, appended_utc > enddate + INTERVAL 60 SECOND AS is_late,
        unnest(['x', 'y', 'z', 'yaw', 'pitch', 'roll', 'qw', 'qx', 'qy', 'qz']) AS channel,
        unnest([x_value, y_value, z_value, yaw, pitch, roll, qw, qx, qy, qz])::DOUBLE AS value
    FROM {{windowed_log}}
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING n_late > 0
