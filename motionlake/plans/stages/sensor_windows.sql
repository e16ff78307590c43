SELECT startdate, enddate, sensor_name, n_readings FROM {{log_means}}
