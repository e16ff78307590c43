WITH points AS (
    SELECT sensor_name || '.' || series AS label, startdate, value
    FROM {{series_points}}
    WHERE isfinite(value)
)
SELECT a.label AS series_a, b.label AS series_b, count(*) AS n_windows,
    CASE WHEN count(*) >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM points a JOIN points b ON a.startdate = b.startdate AND a.label < b.label
GROUP BY ALL
