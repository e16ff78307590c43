-- The accelerometer's samples.
SELECT * FROM {{samples}} WHERE sensor_name = 'accelerometer'
