SELECT session_id, sensor_name, sensor_time AS silent_from,
    coalesce(lead(sensor_time) OVER sensor, max(sensor_time) OVER (PARTITION BY session_id))
        AS silent_until,
    lead(sensor_time) OVER sensor IS NOT NULL AS resumed
FROM (SELECT DISTINCT session_id, sensor_name, sensor_time FROM sensor_readings)
WHERE session_id IS NOT NULL AND sensor_name IS NOT NULL AND sensor_time IS NOT NULL
WINDOW sensor AS (PARTITION BY session_id, sensor_name ORDER BY sensor_time)
QUALIFY silent_until::HUGEINT - silent_from > 3000000000
