SELECT * FROM sensor_metrics WHERE sensor_name = 'accelerometer'
