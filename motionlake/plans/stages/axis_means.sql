SELECT startdate, enddate, sensor_name, avg_x_value, avg_y_value, avg_z_value FROM {{log_means}}
