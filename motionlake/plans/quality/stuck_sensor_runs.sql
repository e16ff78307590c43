WITH changes AS (
    SELECT *,
        (x = lag(x) OVER sensor AND y = lag(y) OVER sensor AND z = lag(z) OVER sensor) IS NOT TRUE
            AS changed
    FROM {{samples}}
    WINDOW sensor AS (PARTITION BY session_id, sensor_name ORDER BY sensor_time)
)
SELECT session_id, sensor_name, min(sensor_time) AS first_time, max(sensor_time) AS last_time,
    count(*) AS n_samples, min(x_value) AS x_value, min(y_value) AS y_value, min(z_value) AS z_value
FROM (
    SELECT *,
        count_if(changed) OVER (PARTITION BY session_id, sensor_name ORDER BY sensor_time) AS run
    FROM changes
)
GROUP BY session_id, sensor_name, run
HAVING n_samples >= 5
