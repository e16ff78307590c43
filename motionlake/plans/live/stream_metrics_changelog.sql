WITH readings AS (SELECT *, appended_utc::DATE AS appended_on FROM {{windowed_log}}),
touched AS (
    SELECT DISTINCT appended_on AS batch_date, startdate, enddate, sensor_name FROM readings
)
SELECT t.*,
    count(DISTINCT appended_on)::INTEGER AS revision,
    count(*) AS n_readings,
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
FROM touched t JOIN readings r
    ON r.startdate = t.startdate
    AND r.sensor_name IS NOT DISTINCT FROM t.sensor_name
    AND r.appended_on <= t.batch_date
GROUP BY ALL
