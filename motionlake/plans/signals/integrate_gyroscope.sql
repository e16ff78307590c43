WITH steps AS (
    SELECT session_id, sensor_time,
        sensor_time - lag(sensor_time) OVER session AS elapsed,
        (elapsed <= 1000000000) IS NOT TRUE AS opens,
        if(opens, 0, (x + lag(x) OVER session) / 2 * elapsed / 1e9) AS turn_x,
        if(opens, 0, (y + lag(y) OVER session) / 2 * elapsed / 1e9) AS turn_y,
        if(opens, 0, (z + lag(z) OVER session) / 2 * elapsed / 1e9) AS turn_z
    FROM {{samples}}
    WHERE sensor_name = 'gyroscope'
    WINDOW session AS (PARTITION BY session_id ORDER BY sensor_time)
)
SELECT session_id, sensor_time, segment,
    sum(turn_x) OVER so_far AS angle_x,
    sum(turn_y) OVER so_far AS angle_y,
    sum(turn_z) OVER so_far AS angle_z
FROM (
    SELECT *,
        count_if(opens) OVER (PARTITION BY session_id ORDER BY sensor_time)::INTEGER AS segment
    FROM steps
)
WINDOW so_far AS (PARTITION BY session_id, segment ORDER BY sensor_time)
