SELECT * EXCLUDE (n_readings) FROM {{log_means}}
