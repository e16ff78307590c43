SELECT session_id, sensor_time AS impact_time, device_id, magnitude AS impact_magnitude,
    count(*) OVER aftermath AS n_after, max(magnitude) OVER aftermath AS max_after
FROM {{acceleration}}
WINDOW aftermath AS (
    PARTITION BY session_id ORDER BY sensor_time
    RANGE BETWEEN 1000000001 FOLLOWING AND 3000000000 FOLLOWING
)
QUALIFY magnitude > 20 AND n_after >= 10 AND max_after < 0.5
