WITH neighbours AS (
    SELECT *,
        lead({'t': sensor_time, 'x': x, 'y': y, 'z': z}) OVER (
            PARTITION BY session_id, sensor_name ORDER BY sensor_time
        ) AS later
    FROM {{samples}}
    WHERE sensor_name IN ('accelerometer', 'gyroscope', 'gravity', 'magnetometer')
),
ticks AS (
    SELECT *, (sensor_time // 200000000 + unnest(range(-1, 10))) * 200000000 AS grid_time
    FROM neighbours
    WHERE later.t - sensor_time <= 1500000000
)
SELECT session_id, sensor_name, sensor_time AS grid_time, x AS x_value, y AS y_value, z AS z_value
FROM neighbours
WHERE sensor_time % 200000000 = 0
UNION ALL
SELECT session_id, sensor_name, grid_time,
    x + (later.x - x) * (grid_time - sensor_time) / (later.t - sensor_time),
    y + (later.y - y) * (grid_time - sensor_time) / (later.t - sensor_time),
    z + (later.z - z) * (grid_time - sensor_time) / (later.t - sensor_time)
FROM ticks
WHERE grid_time > sensor_time AND grid_time < later.t
