SELECT startdate, enddate, sensor_name, avg_qw, avg_qx, avg_qy, avg_qz FROM {{log_means}}
