-- The ten newest stored rows of each plotted sensor.
SELECT
    row_number() OVER (
        PARTITION BY sensor_name ORDER BY enddate DESC, batch_id DESC, startdate DESC
    )::INTEGER AS position,
    *
FROM sensor_metrics
WHERE sensor_name IN ('accelerometer', 'gyroscope', 'gravity', 'orientation', 'magnetometer')
QUALIFY position <= 10
