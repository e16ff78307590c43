-- The window means of the archive.
SELECT startdate, startdate + INTERVAL 10 SECOND AS enddate, sensor_name, count(*) AS n_readings,
    avg(x_value::DOUBLE) AS avg_x_value,
    avg(y_value::DOUBLE) AS avg_y_value,
    avg(z_value::DOUBLE) AS avg_z_value,
    avg(yaw::DOUBLE) AS avg_yaw,
    avg(pitch::DOUBLE) AS avg_pitch,
    avg(roll::DOUBLE) AS avg_roll,
    avg(qw::DOUBLE) AS avg_qw,
    avg(qx::DOUBLE) AS avg_qx,
    avg(qy::DOUBLE) AS avg_qy,
    avg(qz::DOUBLE) AS avg_qz
FROM {{timed_readings}}
GROUP BY ALL
