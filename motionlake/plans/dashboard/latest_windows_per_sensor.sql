SELECT *,
    row_number() OVER (PARTITION BY sensor_name ORDER BY enddate DESC, startdate DESC)::INTEGER
        AS position
FROM {{current_metrics}}
WHERE sensor_name IN ('accelerometer', 'gyroscope', 'gravity', 'orientation', 'magnetometer')
QUALIFY position <= 10
