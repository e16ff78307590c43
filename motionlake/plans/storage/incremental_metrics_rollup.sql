SELECT grain, date_trunc(grain, startdate)::TIMESTAMP AS period_start, sensor_name, channel,
    count(*) AS n_values, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT *,
        unnest(['x', 'y', 'z', 'yaw', 'pitch', 'roll', 'qw', 'qx', 'qy', 'qz']) AS channel,
        unnest([x_value, y_value, z_value, yaw, pitch, roll, qw, qx, qy, qz])::DOUBLE AS value
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {{timed_readings}})
)
WHERE isfinite(value)
GROUP BY ALL
