-- The newest revision of each stored window and sensor.
SELECT * FROM sensor_metrics
QUALIFY row_number() OVER (PARTITION BY startdate, sensor_name ORDER BY batch_id DESC) = 1
