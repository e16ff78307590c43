SELECT * FROM sensor_metrics
