WITH device AS (
    SELECT device_id FROM sensor_readings WHERE device_id IS NOT NULL
    GROUP BY device_id ORDER BY count(DISTINCT reading_id) DESC, device_id LIMIT 1
),
sessions AS (SELECT session_id FROM sensor_readings WHERE device_id IN (FROM device)),
marked AS (
    SELECT *,
        if(device_id IS NULL, session_id IN (FROM sessions), device_id IN (FROM device)) IS NOT TRUE
            AS is_left
    FROM {{timed_readings}}
)
SELECT startdate, startdate + INTERVAL 10 SECOND AS enddate, sensor_name,
    count(*) FILTER (is_left) AS n_readings, count(*) FILTER (NOT is_left) AS n_erased,
    avg(x_value::DOUBLE) FILTER (is_left) AS avg_x_value,
    avg(y_value::DOUBLE) FILTER (is_left) AS avg_y_value,
    avg(z_value::DOUBLE) FILTER (is_left) AS avg_z_value,
    avg(yaw::DOUBLE) FILTER (is_left) AS avg_yaw,
    avg(pitch::DOUBLE) FILTER (is_left) AS avg_pitch,
    avg(roll::DOUBLE) FILTER (is_left) AS avg_roll,
    avg(qw::DOUBLE) FILTER (is_left) AS avg_qw,
    avg(qx::DOUBLE) FILTER (is_left) AS avg_qx,
    avg(qy::DOUBLE) FILTER (is_left) AS avg_qy,
    avg(qz::DOUBLE) FILTER (is_left) AS avg_qz
FROM marked
GROUP BY startdate, sensor_name
HAVING n_readings > 0
