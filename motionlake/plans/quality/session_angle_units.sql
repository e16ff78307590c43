WITH halves AS (
    SELECT session_id, unit, qw::DOUBLE AS w, qx::DOUBLE AS x, qy::DOUBLE AS y, qz::DOUBLE AS z,
        yaw * factor / 2 AS a, pitch * factor / 2 AS b, roll * factor / 2 AS c,
        sqrt(w * w + x * x + y * y + z * z) AS norm
    FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings),
        (VALUES ('radians', 1::DOUBLE), ('degrees', pi() / 180)) AS units(unit, factor)
    WHERE sensor_name = 'orientation' AND session_id IS NOT NULL
        AND isfinite(a + b + c + norm) AND norm >= 0.5
),
compared AS (
    SELECT session_id, unit,
        2 * acos(least(1, abs(
            cos(a) * (cos(b) * (w * cos(c) + y * sin(c)) + sin(b) * (x * cos(c) + z * sin(c)))
            + sin(a) * (cos(b) * (z * cos(c) - x * sin(c)) + sin(b) * (y * cos(c) - w * sin(c)))
        ) / norm)) <= 0.05 AS agrees
    FROM halves
)
SELECT session_id, count(*) // 2 AS n_readings,
    count(*) FILTER (agrees AND compared.unit = 'radians') AS n_radians,
    count(*) FILTER (agrees AND compared.unit = 'degrees') AS n_degrees,
    CASE WHEN (2 * n_radians > n_readings) <> (2 * n_degrees > n_readings)
        THEN if(n_radians > n_degrees, 'radians', 'degrees') END AS unit
FROM compared
GROUP BY session_id
