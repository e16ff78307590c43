-- The angle between two rotations follows from the trace of one matrix times the other's transpose.
WITH poses AS (
    SELECT DISTINCT ON (reading_id) device_id,
        CASE WHEN isfinite(yaw) THEN yaw::DOUBLE END AS a,
        CASE WHEN isfinite(pitch) THEN pitch::DOUBLE END AS b,
        CASE WHEN isfinite(roll) THEN roll::DOUBLE END AS c,
        CASE WHEN isfinite(qw) THEN qw::DOUBLE END AS w,
        CASE WHEN isfinite(qx) THEN qx::DOUBLE END AS x,
        CASE WHEN isfinite(qy) THEN qy::DOUBLE END AS y,
        CASE WHEN isfinite(qz) THEN qz::DOUBLE END AS z
    FROM sensor_readings
    WHERE sensor_name = 'orientation'
),
compared AS (
    SELECT device_id, w * w + x * x + y * y + z * z AS norm,
        (w * w + x * x - y * y - z * z) * (cos(a) * cos(c) - sin(a) * sin(b) * sin(c))
        + 2 * (x * y - w * z) * -sin(a) * cos(b)
        + 2 * (x * z + w * y) * (cos(a) * sin(c) + sin(a) * sin(b) * cos(c))
        + 2 * (x * y + w * z) * (sin(a) * cos(c) + cos(a) * sin(b) * sin(c))
        + (w * w - x * x + y * y - z * z) * cos(a) * cos(b)
        + 2 * (y * z - w * x) * (sin(a) * sin(c) - cos(a) * sin(b) * cos(c))
        + 2 * (x * z - w * y) * -cos(b) * sin(c)
        + 2 * (y * z + w * x) * sin(b)
        + (w * w - x * x - y * y + z * z) * cos(b) * cos(c) AS trace,
        CASE
            WHEN trace IS NULL THEN 'incomplete'
            WHEN abs(sqrt(norm) - 1) > 0.01 THEN 'not_unit'
            WHEN (trace / norm - 1) / 2 < cos(0.05) THEN 'mismatched'
            ELSE 'consistent'
        END AS finding
    FROM poses
)
SELECT device_id, count(*) AS n_readings,
    count(*) FILTER (finding = 'incomplete') AS n_incomplete,
    count(*) FILTER (finding = 'not_unit') AS n_not_unit,
    count(*) FILTER (finding = 'mismatched') AS n_mismatched,
    count(*) FILTER (finding = 'consistent') AS n_consistent
FROM compared
GROUP BY device_id
