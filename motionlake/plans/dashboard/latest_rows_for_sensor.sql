SELECT * FROM {{latest_rows}} WHERE sensor_name = 'accelerometer'
