SELECT device_id, startdate, angle, count(*) AS n_values, avg(value) AS plain_mean,
    sqrt(avg(cos(value)) ** 2 + avg(sin(value)) ** 2) AS resultant,
    if(resultant < 1e-6, NULL, atan2(avg(sin(value)), avg(cos(value)))) AS circular_mean
FROM (
    SELECT *, unnest(['yaw', 'pitch', 'roll']) AS angle, unnest([yaw, pitch, roll])::DOUBLE AS value
    FROM {{timed_readings}}
    WHERE sensor_name = 'orientation'
)
WHERE isfinite(value)
GROUP BY device_id, startdate, angle
