WITH channel_values AS (
    SELECT startdate, sensor_name,
        unnest(['x', 'y', 'z', 'yaw', 'pitch', 'roll', 'qw', 'qx', 'qy', 'qz']) AS channel,
        unnest([x_value, y_value, z_value, yaw, pitch, roll, qw, qx, qy, qz])::DOUBLE AS value
    FROM {{timed_readings}}
)
SELECT startdate, sensor_name, channel,
    count(finite) AS n_values, count(*) - count(finite) AS n_not_finite,
    min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, median(finite) AS median_value,
    stddev_pop(finite) AS stddev_value, sqrt(avg(finite * finite)) AS rms_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM channel_values)
WHERE value IS NOT NULL
GROUP BY ALL
