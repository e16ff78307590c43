WITH poses AS (
    SELECT session_id, sensor_time AS pose_time,
        qw::DOUBLE AS a, qx::DOUBLE AS b, qy::DOUBLE AS c, qz::DOUBLE AS d,
        a * a + b * b + c * c + d * d AS norm
    FROM sensor_readings
    WHERE sensor_name = 'orientation' AND isfinite(norm) AND norm >= 0.25
    QUALIFY row_number() OVER (PARTITION BY session_id, sensor_time ORDER BY reading_id) = 1
)
SELECT s.session_id, sensor_time, pose_time,
    ((a * a + b * b - c * c - d * d) * x + 2 * (b * c - a * d) * y + 2 * (b * d + a * c) * z) / norm
        AS world_x,
    (2 * (b * c + a * d) * x + (a * a - b * b + c * c - d * d) * y + 2 * (c * d - a * b) * z) / norm
        AS world_y,
    (2 * (b * d - a * c) * x + 2 * (c * d + a * b) * y + (a * a - b * b - c * c + d * d) * z) / norm
        AS world_z
FROM {{acceleration}} s
ASOF JOIN poses p ON p.session_id = s.session_id AND sensor_time >= pose_time
WHERE sensor_time - pose_time <= 1000000000
