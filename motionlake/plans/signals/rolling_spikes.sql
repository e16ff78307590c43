SELECT session_id, sensor_time, magnitude,
    count(*) OVER baseline AS n_baseline,
    avg(magnitude) OVER baseline AS baseline_mean,
    stddev_pop(magnitude) OVER baseline AS baseline_stddev,
    (magnitude - baseline_mean) / greatest(baseline_stddev, 0.05) AS score
FROM {{acceleration}}
WINDOW baseline AS (
    PARTITION BY session_id ORDER BY sensor_time RANGE BETWEEN 5000000000 PRECEDING AND 1 PRECEDING
)
QUALIFY n_baseline >= 20 AND abs(score) > 5
