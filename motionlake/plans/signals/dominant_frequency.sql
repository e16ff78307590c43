WITH centred AS (
    SELECT session_id, startdate, count(*) OVER stretch AS n_samples,
        (sensor_time - epoch_ns(startdate)) / 1e9 AS t,
        x - avg(x) OVER stretch AS dx, y - avg(y) OVER stretch AS dy, z - avg(z) OVER stretch AS dz
    FROM {{acceleration}}
    WINDOW stretch AS (PARTITION BY session_id, startdate)
    QUALIFY n_samples >= 20
),
spectra AS (
    SELECT session_id, startdate, n_samples, f,
        (
            sum(dx * cos(2 * pi() * f * t)) ** 2 + sum(dx * sin(2 * pi() * f * t)) ** 2
            + sum(dy * cos(2 * pi() * f * t)) ** 2 + sum(dy * sin(2 * pi() * f * t)) ** 2
            + sum(dz * cos(2 * pi() * f * t)) ** 2 + sum(dz * sin(2 * pi() * f * t)) ** 2
        ) / n_samples ** 2 AS power
    FROM (SELECT *, unnest(range(1, 50)) / 10 AS f FROM centred)
    GROUP BY session_id, startdate, n_samples, f
)
SELECT session_id, startdate, n_samples,
    if(peak < 1e-12, NULL, min(f)) AS frequency_hz, if(peak < 1e-12, 0, peak) AS peak_power
FROM (SELECT *, max(power) OVER (PARTITION BY session_id, startdate) AS peak FROM spectra)
WHERE peak - power <= 1e-9 * peak
GROUP BY session_id, startdate, n_samples, peak
