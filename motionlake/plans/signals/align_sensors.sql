WITH samples AS {{samples}}
SELECT acc.session_id, acc.sensor_time,
    acc.x_value AS acc_x, acc.y_value AS acc_y, acc.z_value AS acc_z,
    if(acc.sensor_time - gyro.sensor_time <= 2000000000, gyro.x_value, NULL) AS gyro_x,
    if(acc.sensor_time - gyro.sensor_time <= 2000000000, gyro.y_value, NULL) AS gyro_y,
    if(acc.sensor_time - gyro.sensor_time <= 2000000000, gyro.z_value, NULL) AS gyro_z,
    if(acc.sensor_time - grav.sensor_time <= 2000000000, grav.x_value, NULL) AS grav_x,
    if(acc.sensor_time - grav.sensor_time <= 2000000000, grav.y_value, NULL) AS grav_y,
    if(acc.sensor_time - grav.sensor_time <= 2000000000, grav.z_value, NULL) AS grav_z,
    if(acc.sensor_time - mag.sensor_time <= 2000000000, mag.x_value, NULL) AS mag_x,
    if(acc.sensor_time - mag.sensor_time <= 2000000000, mag.y_value, NULL) AS mag_y,
    if(acc.sensor_time - mag.sensor_time <= 2000000000, mag.z_value, NULL) AS mag_z
FROM (FROM samples WHERE sensor_name = 'accelerometer') acc
ASOF LEFT JOIN (FROM samples WHERE sensor_name = 'gyroscope') gyro
    ON gyro.session_id = acc.session_id AND acc.sensor_time >= gyro.sensor_time
ASOF LEFT JOIN (FROM samples WHERE sensor_name = 'gravity') grav
    ON grav.session_id = acc.session_id AND acc.sensor_time >= grav.sensor_time
ASOF LEFT JOIN (FROM samples WHERE sensor_name = 'magnetometer') mag
    ON mag.session_id = acc.session_id AND acc.sensor_time >= mag.sensor_time
