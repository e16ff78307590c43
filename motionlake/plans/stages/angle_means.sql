SELECT startdate, enddate, sensor_name, avg_yaw, avg_pitch, avg_roll FROM {{log_means}}
