WITH windows AS (
    SELECT * EXCLUDE (batch_id) REPLACE (
        make_timestamp(epoch_us(startdate)) AS startdate,
        make_timestamp(epoch_us(enddate)) AS enddate
    )
    FROM {{current_metrics}}
),
aged AS (SELECT *, startdate < (max(startdate) OVER ())::DATE - 2 AS is_old FROM windows)
SELECT * EXCLUDE (is_old), 'recent' AS tier, 1::BIGINT AS n_windows FROM aged WHERE NOT is_old
UNION ALL BY NAME
SELECT date_trunc('hour', aged.startdate) AS startdate,
    date_trunc('hour', aged.startdate) + INTERVAL 1 HOUR AS enddate,
    sensor_name, 'hourly' AS tier, count(*) AS n_windows,
    avg(avg_x_value) FILTER (isfinite(avg_x_value)) AS avg_x_value,
    avg(avg_y_value) FILTER (isfinite(avg_y_value)) AS avg_y_value,
    avg(avg_z_value) FILTER (isfinite(avg_z_value)) AS avg_z_value,
    avg(avg_yaw) FILTER (isfinite(avg_yaw)) AS avg_yaw,
    avg(avg_pitch) FILTER (isfinite(avg_pitch)) AS avg_pitch,
    avg(avg_roll) FILTER (isfinite(avg_roll)) AS avg_roll,
    avg(avg_qw) FILTER (isfinite(avg_qw)) AS avg_qw,
    avg(avg_qx) FILTER (isfinite(avg_qx)) AS avg_qx,
    avg(avg_qy) FILTER (isfinite(avg_qy)) AS avg_qy,
    avg(avg_qz) FILTER (isfinite(avg_qz)) AS avg_qz
FROM aged
WHERE is_old
GROUP BY ALL
