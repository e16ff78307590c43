WITH revisions AS (
    SELECT sensor_name, startdate, batch_id,
        unnest(CASE sensor_name
            WHEN 'orientation' THEN ['Yaw', 'Pitch', 'Roll', 'QW', 'QX', 'QY', 'QZ']
            ELSE ['X', 'Y', 'Z']
        END) AS series,
        unnest(CASE sensor_name
            WHEN 'orientation' THEN [avg_yaw, avg_pitch, avg_roll, avg_qw, avg_qx, avg_qy, avg_qz]
            ELSE [avg_x_value, avg_y_value, avg_z_value]
        END) AS value
    FROM (SELECT DISTINCT * FROM sensor_metrics)
    WHERE sensor_name IN ('accelerometer', 'gyroscope', 'gravity', 'orientation', 'magnetometer')
), points AS (
    SELECT sensor_name, series, count(*) > 1 AS is_revised,
        list(CASE WHEN isfinite(value) THEN value END ORDER BY batch_id) AS history
    FROM revisions
    GROUP BY sensor_name, series, startdate
)
SELECT sensor_name, series, count(*) AS n_points, count(*) FILTER (is_revised) AS n_revised,
    avg(abs(history[-1] - history[1])) FILTER (is_revised) AS mean_shift,
    max(abs(history[-1] - history[1])) FILTER (is_revised) AS max_shift
FROM points
GROUP BY ALL
